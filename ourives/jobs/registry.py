"""The eight datasets a build produces, with what each reads and how its
snapshot is written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ourives.plans.catalog import build_product_catalog
from ourives.plans.parties import build_customers, build_sellers
from ourives.plans.sales import build_sales
from ourives.plans.stock import build_stock_valuation
from ourives.plans.stores import build_store_list
from ourives.plans.targets import build_seller_targets, build_store_targets
from ourives.sources.tables import SourceTables


@dataclass(frozen=True)
class DatasetSpec:
    """``sort`` names snapshot sort columns; a leading ``-`` sorts descending.
    ``dealt`` tells that ``build`` has already range-partitioned the rows by tenant and these."""

    name: str
    reads: tuple[str, ...]
    build: Callable[[SourceTables, object], DataFrame]
    sort: tuple = ()
    drop: tuple[str, ...] = ()
    cols: int = 0
    dealt: bool = False
    extra: dict = field(default_factory=dict)


DATASETS: tuple[DatasetSpec, ...] = (
    DatasetSpec("sales", ("movement_lines", "major_groups", "stores", "operations", "parties",
                          "code_lists"),
                lambda src, as_of: build_sales(src, keep_order_column=True),
                sort=("-_datas",), drop=("_datas",), cols=23, dealt=True),
    DatasetSpec("product_catalog", ("products", "major_groups", "code_lists", "fx_quotes",
                                    "stock_policies", "movement_lines"),
                lambda src, as_of: build_product_catalog(src), cols=34),
    DatasetSpec("stock_valuation", ("stock_balances", "products", "parties", "code_lists",
                                    "fx_quotes"),
                lambda src, as_of: build_stock_valuation(src), cols=13),
    DatasetSpec("customers", ("parties",), lambda src, as_of: build_customers(src, as_of),
                cols=39),
    DatasetSpec("sellers", ("movement_lines", "parties"), lambda src, as_of: build_sellers(src),
                cols=3),
    DatasetSpec("stores", ("stores",), lambda src, as_of: build_store_list(src), cols=3),
    DatasetSpec("seller_targets", ("seller_target_rows",),
                lambda src, as_of: build_seller_targets(src),
                sort=("Empresa", "Usuario", "Data_Inicio"), cols=5),
    DatasetSpec("store_targets", ("store_target_rows",),
                lambda src, as_of: build_store_targets(src),
                sort=("Empresa", "Data_Inicio"), cols=4),
)

BY_NAME = {d.name: d for d in DATASETS}
