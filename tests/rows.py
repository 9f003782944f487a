"""Small source tables built in tests (all content made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ourives.sources.schemas import SOURCE_SCHEMAS
from ourives.sources.tables import SourceTables


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables(spark, **rows) -> SourceTables:
    """SourceTables from lists of dicts; unnamed columns are NULL, unnamed
    tables empty. Every row gets tenant 't1' unless it names one."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        data = []
        for r in rows.get(name, []):
            r = {"tenant": "t1", **r}
            data.append(tuple(r.get(f.name) for f in schema.fields))
        frames[name] = spark.createDataFrame(data, schema)
    return SourceTables.from_frames(spark, frames)


def line(**kw):
    base = dict(emps="01", dopes="VDA", tipoops=1, numes=1, datas=T("2024-01-02 09:00:00"),
                iclis="C1", rclis="Ana", vends="V1", ggrus="PA", cpros="P1",
                empdopnums="01VDA1", qtds=D(1), totas=D(10), valrats=D(0), valdescs=D(0),
                custos=D(5), totbrts=D(10))
    base.update(kw)
    return base


GROUPS = [dict(codigos="PA", descs="Produto acabado", relgers=1),
          dict(codigos="NR", descs="Nao reportado", relgers=2),
          dict(codigos="NL", descs="Sem flag", relgers=None)]
