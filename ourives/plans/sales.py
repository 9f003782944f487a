"""The ``sales`` dataset: reportable sales per operation and item.

Lines with an operation type below 90 (sales; 89 is consignment) whose major
group is reported are enriched with the store class, the operation's sales
event and the seller's name, then summed over identical line descriptions.
The full timestamp is part of the description, so two operations of one day
stay two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ourives.functions import concat_id, key, to_date, to_decimal, to_integer, trim_text
from ourives.operators import code_list, key_join, reportable_lines, used_rows
from ourives.sources.tables import SourceTables

SALES_COLUMNS = [
    "tenant", "Empresa", "Classificacao_Emp", "Operacao", "Tipo_operacao", "No_Oper", "Data",
    "Cod_Cliente", "Nome_Cliente", "Cod_Vend", "Consultora", "Grande_Grupo", "Cod_Prod",
    "Cod_Barras", "Tamanho", "Qtd", "Total_Liq", "Desconto", "Desconto_validado", "Custo",
    "Total_Bruto", "Evento", "Desc_Evento", "ID_Venda",
]

# Group columns of the sales dataset: (output name, source column).
SALES_GROUP = [
    ("Empresa", "emps"), ("Classificacao_Emp", "_class"), ("Operacao", "dopes"),
    ("Cod_Cliente", "iclis"), ("Nome_Cliente", "rclis"), ("Cod_Vend", "vends"),
    ("Consultora", "_seller"), ("Grande_Grupo", "ggrus"), ("Cod_Prod", "cpros"),
    ("Cod_Barras", "codbarras"), ("Tamanho", "codtams"), ("Evento", "_codevents"),
    ("Desc_Evento", "_desc_event"),
]


def _with_events(lines: DataFrame, operations: DataFrame, newest_first: bool) -> DataFrame:
    """Lines with their operation's event ``_codevents``, one row per matching operation, dealt out by tenant and timestamp.

    Lines are wide, so they move only once. The operations learn the timestamps of their lines from
    the three columns that tell them, and go to the tasks that have these lines.
    """
    lines = lines.withColumn("_op", key("empdopnums"))
    times = lines.select("tenant", "_op", "datas").repartition("tenant", "_op").distinct()
    events = operations.select("tenant", key("empdopnums").alias("_op"), F.struct("codevents").alias("_event"))
    both = lines.unionByName(times.join(events, ["tenant", "_op"]), allowMissingColumns=True)
    both = both.repartitionByRange("tenant", F.desc("datas")) if newest_first else both.repartition("tenant", "datas")
    found = F.collect_list("_event").over(Window.partitionBy("tenant", "datas", "_op"))
    return (both.withColumn("_events", found).where("_event IS NULL")
            .select(*(c for c in lines.columns if c != "_op"), F.explode_outer("_events").alias("_event"))
            .withColumn("_codevents", F.col("_event.codevents")).drop("_event"))


def enriched_sales_lines(src: SourceTables, lines: DataFrame | None = None,
                         newest_first: bool = False) -> DataFrame:
    """Reportable sales lines with store class, event and seller name attached.

    ``lines`` defaults to the source movement lines; a stream or a batch of
    lines can be passed instead. One output row per combination of matches.

    Lines of one tenant and timestamp come in one task, so grouping them moves no sums,
    which are wider than the lines and hardly fewer. With ``newest_first`` the tasks
    follow each other by tenant and falling timestamp. The names are looked up after that in
    small tables that every task gets, which leaves the lines where they are.
    """
    ml = src["movement_lines"] if lines is None else lines
    ml = reportable_lines(ml.where(F.col("tipoops") < 90), src["major_groups"])
    sellers = used_rows(src["parties"], "iclis", ml, "vends")
    ml = _with_events(ml, src["operations"], newest_first)
    ml = key_join(ml, "emps", F.broadcast(src["stores"]), "cemps", {"class": "_class"})
    ml = key_join(ml, "_codevents", F.broadcast(code_list(src["code_lists"], "sales_event")), "code",
                  {"descr": "_desc_event"})
    return key_join(ml, "vends", F.broadcast(sellers), "iclis", {"rclis": "_seller"})


def sales_group_columns():
    return ([F.col("tenant")]
            + [trim_text(srcc).alias(out) for out, srcc in SALES_GROUP]
            + [F.col("tipoops").cast("string").alias("Tipo_operacao"),
               F.col("numes").cast("bigint").alias("No_Oper"),
               F.col("datas").alias("_datas")])


def sales_measures():
    """Per-group sums. Four amounts round each line to 3 places first."""
    return [
        F.sum("qtds").alias("_qtd_raw"),
        F.sum(F.round("totas", 3)).cast("decimal(20,3)").alias("Total_Liq"),
        F.sum(F.round("valrats", 3)).cast("decimal(20,3)").alias("Desconto"),
        F.sum(F.col("valdescs") - F.col("valrats")).alias("Desconto_validado"),
        F.sum(F.round("custos", 3)).cast("decimal(20,3)").alias("Custo"),
        F.sum(F.round("totbrts", 3)).cast("decimal(20,3)").alias("Total_Bruto"),
    ]


def finish_sales(grouped: DataFrame, keep_order_column: bool = False) -> DataFrame:
    """Final projection: column order, date, truncated quantity and the id."""
    out = grouped.select(
        *[c for c in SALES_COLUMNS if c in ("tenant", "Empresa", "Classificacao_Emp", "Operacao",
                                            "Tipo_operacao", "No_Oper")],
        to_date("_datas").alias("Data"),
        "Cod_Cliente", "Nome_Cliente", "Cod_Vend", "Consultora", "Grande_Grupo", "Cod_Prod",
        "Cod_Barras", "Tamanho",
        to_integer("_qtd_raw", "bigint").alias("Qtd"),
        "Total_Liq", "Desconto", "Desconto_validado", "Custo", "Total_Bruto",
        "Evento", "Desc_Evento",
        concat_id("Cod_Cliente", to_date("_datas")).alias("ID_Venda"),
        *(["_datas"] if keep_order_column else []),
    )
    return out


def build_sales(src: SourceTables, keep_order_column: bool = False,
                lines: DataFrame | None = None) -> DataFrame:
    """The sales dataset. With ``keep_order_column`` the raw timestamp
    ``_datas`` is kept and the rows are dealt out by tenant and falling timestamp,
    so a snapshot can be written newest first without moving them again."""
    grouped = (enriched_sales_lines(src, lines, newest_first=keep_order_column)
               .groupBy(*sales_group_columns())
               .agg(*sales_measures()))
    return finish_sales(grouped, keep_order_column)


def sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dataset over the source tables in ``folder``."""
    return build_sales(SourceTables.from_folder(spark, folder))
