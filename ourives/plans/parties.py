"""The ``customers`` and ``sellers`` datasets.

``parties`` holds customers, sellers and stock accounts in one table. A
customer points to its seller (``contavens``) and its parent account
(``contaprinc``); both are resolved one level deep within the tenant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ourives.functions import (
    calendar_years, flag_label, normalize_email, to_date, trim_text,
)
from ourives.operators import key_join, used_rows
from ourives.sources.tables import SourceTables

# Name shown for a seller code that has no party.
UNKNOWN_SELLER = "Sem Vendedor"

# Output name <- trimmed source column, for the plain text columns of customers.
_TEXT = {
    "Grupo": "grupos", "Cod_Cliente": "iclis", "Nome": "rclis", "Sexo": "sexos",
    "Estado_Civil": "estcivils", "CPF": "cpfs", "DDD": "ddds", "Cel": "faxs",
    "Tel1": "tel1s", "Tel2": "tel2s", "Tel3": "tel3s", "Conjuge": "conjuges",
    "CPF_Conjuge": "cpfcs", "CEP": "ceps", "Endereco": "endes", "Numero": "nums",
    "Complemento": "compls", "Bairro": "bairs", "Cidade": "cidas", "Estado": "estas",
    "Pais": "paises", "VIP": "fpubls",
}

CUSTOMER_COLUMNS = [
    "tenant", "Cod_Conta_Principal", "Conta_Principal", "Grupo", "Cod_Cliente", "Nome", "Sexo",
    "Estado_Civil", "CPF", "Data_Nascimento", "Idade", "Data_Casamento", "Idade_Casamento",
    "Cod_Vend", "Consultora", "DDD", "Cel", "Tel1", "Tel2", "Tel3", "Email", "Conjuge",
    "CPF_Conjuge", "CEP", "Endereco", "Numero", "Complemento", "Bairro", "Cidade", "Estado",
    "Pais", "VIP", "Ultima_Compra", "Data_Inclusao", "Anos_Marca", "Data_Alteracao", "ctelems",
    "Status", "Dia_Nascimento", "Mes_Nascimento",
]


def build_customers(src: SourceTables, as_of: dt.date | str | None = None) -> DataFrame:
    """Cleaned party master. ``as_of`` (default today) fixes the ages."""
    parties = src["parties"]
    # only parties that are someone's seller or parent take part in the lookups
    sellers = used_rows(parties, "iclis", parties, "contavens")
    parents = used_rows(parties, "iclis", parties, "contaprinc")
    p = key_join(parties, "contavens", F.broadcast(sellers), "iclis", {"rclis": "_seller"})
    p = key_join(p, "contaprinc", parents, "iclis", {"rclis": "_parent"})
    t = {out: trim_text(c).alias(out) for out, c in _TEXT.items()}
    return p.select(
        "tenant",
        trim_text("contaprinc").alias("Cod_Conta_Principal"),
        trim_text(F.coalesce("_parent", "rclis")).alias("Conta_Principal"),
        t["Grupo"], t["Cod_Cliente"], t["Nome"], t["Sexo"], t["Estado_Civil"], t["CPF"],
        to_date("nascs").alias("Data_Nascimento"),
        calendar_years("nascs", as_of).alias("Idade"),
        to_date("dtcasas").alias("Data_Casamento"),
        calendar_years("dtcasas", as_of).alias("Idade_Casamento"),
        trim_text("contavens").alias("Cod_Vend"),
        trim_text("_seller").alias("Consultora"),
        t["DDD"], t["Cel"], t["Tel1"], t["Tel2"], t["Tel3"],
        normalize_email("emails").alias("Email"),
        t["Conjuge"], t["CPF_Conjuge"], t["CEP"], t["Endereco"], t["Numero"], t["Complemento"],
        t["Bairro"], t["Cidade"], t["Estado"], t["Pais"], t["VIP"],
        to_date("ultcomps").alias("Ultima_Compra"),
        to_date("dataincs").alias("Data_Inclusao"),
        calendar_years("dataincs", as_of).alias("Anos_Marca"),
        to_date("dtalts").alias("Data_Alteracao"),
        F.col("ctelems"),
        flag_label("inativas", 0, "Ativo", "Inativo").alias("Status"),
        F.dayofmonth("nascs").alias("Dia_Nascimento"),
        F.month("nascs").alias("Mes_Nascimento"),
    )


def build_sellers(src: SourceTables) -> DataFrame:
    """Every seller code seen on any movement line, with group and name.

    The lines are reduced to their distinct seller codes first (a partial
    aggregate on each partition), so the party lookup joins one row per code
    instead of one per line.
    """
    codes = src["movement_lines"].select("tenant", "vends").distinct()
    j = key_join(codes, "vends", src["parties"], "iclis", {"grupos": "_grupo", "rclis": "_nome"})
    return j.select(
        "tenant",
        F.coalesce(trim_text("_grupo"), F.lit("")).alias("Grupo"),
        F.coalesce(trim_text("vends"), F.lit("")).alias("Cod_Funcionario"),
        F.coalesce(trim_text("_nome"), F.lit(UNKNOWN_SELLER)).alias("Nome"),
    ).distinct()


def customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_customers(SourceTables.from_folder(spark, folder))


def sellers_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_sellers(SourceTables.from_folder(spark, folder))
