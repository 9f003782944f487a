"""Declared schemas of the ERP source tables.

The ERP declares no DDL, so the types below are this package's choice,
inferred from how each column is used. Codes stay raw (blank padding kept) so
concatenated keys keep their inner blanks; trimming happens in the datasets.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()
QTY = DecimalType(12, 3)
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 4)
RATE = DecimalType(10, 4)
S = StringType()
I = IntegerType()
L = LongType()


def _schema(*cols) -> StructType:
    return StructType([StructField("tenant", S)] + [
        StructField(c, S) if isinstance(c, str) else StructField(c[0], c[1]) for c in cols
    ])


SOURCE_SCHEMAS: dict[str, StructType] = {
    # sales movement lines, the main fact: one row per line of an operation
    "movement_lines": _schema(
        "emps", "dopes", ("tipoops", I), ("numes", L), ("datas", TS), "iclis", "rclis",
        "vends", "ggrus", "cpros", "codbarras", "codtams", "empdopnums", ("qtds", QTY),
        ("totas", AMOUNT), ("valrats", AMOUNT), ("valdescs", AMOUNT), ("custos", AMOUNT),
        ("totbrts", AMOUNT)),
    # operation headers carrying the sales event
    "operations": _schema("empdopnums", "codevents"),
    # customers, sellers and stock accounts in one table
    "parties": _schema(
        "iclis", "rclis", "contaprinc", "contavens", "grupos", "sexos", "estcivils", "cpfs",
        ("nascs", TS), ("dtcasas", TS), "ddds", "faxs", "tel1s", "tel2s", "tel3s", "emails",
        "conjuges", "cpfcs", "ceps", "endes", "nums", "compls", "bairs", "cidas", "estas",
        "paises", "fpubls", ("ultcomps", TS), ("dataincs", TS), ("dtalts", TS), "ctelems",
        ("inativas", I)),
    # product master
    "products": _schema(
        "cpros", "dpros", "colecoes", "cgrus", "sgrus", "mercs", "metals", "codcors",
        "codscols", "cftios", "codfinp", "cclass", "linhas", "moecusfs", ("markupa", RATE),
        ("pcuss", PRICE), ("pvens", PRICE), ("custofs", PRICE), ("pesoms", QTY),
        ("encoms", I), ("situas", I), ("dtincs", TS)),
    # stock on hand
    "stock_balances": _schema("emps", "grupos", "estos", "cunis", "cpros", ("sqtds", QTY)),
    # minimum and ideal stock, several rows per product
    "stock_policies": _schema("cpros", ("qmins", QTY), ("qideal", QTY)),
    # monthly seller quotas
    "seller_target_rows": _schema("emps", "usuars", ("datinis", TS), ("datfins", TS),
                                  ("cotas", PRICE)),
    # monthly store targets
    "store_target_rows": _schema("emps", ("dtinis", TS), ("dtfims", TS), ("metasemp", PRICE)),
    # dated currency quotes
    "fx_quotes": _schema("cmoes", ("datas", TS), ("valos", RATE)),
    # stores
    "stores": _schema("cemps", "class", "razas"),
    # top product groups; relgers = 2 is not reported
    "major_groups": _schema("codigos", "descs", ("relgers", I)),
    # the ERP's small code tables in one table
    "code_lists": _schema("list_name", "code", "descr", ("flag", I)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
