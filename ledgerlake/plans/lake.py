"""Lazily derived tables of one data folder, shared by the jobs in `plans`.

Each property is a lazy DataFrame (nothing is cached here, and only rows are counted); a job that
uses several of them gets one Catalyst plan, and Spark reuses identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import budget as B
from ..operators import silver as S
from ..operators import star as G
from ..sources.tables import read_table

#: Sales lines for which one task can hold all lines of a customer or item.
LINES_PER_PART = 10_000_000


class Lake:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return S.clean_customer_master(self.table("customer_master"))

    @cached_property
    def products(self) -> DataFrame:
        return S.clean_product_master(self.table("product_master"))

    @cached_property
    def salespeople(self) -> DataFrame:
        return S.clean_salespeople(self.table("salespeople"))

    @cached_property
    def mapping(self) -> DataFrame:
        return S.dedupe_customer_mapping(self.table("customer_mapping"))

    @cached_property
    def merged_sales(self) -> DataFrame:
        return S.merge_sales_history(self.table("sales_lines"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        spread = 1 + self.table("sales_lines").count() // LINES_PER_PART
        return G.build_fact_sales(self.merged_sales, self.customers, self.products, self.salespeople, spread=spread)

    @cached_property
    def dim_product(self) -> DataFrame:
        return G.build_dim_product(self.products)

    @cached_property
    def budget(self) -> DataFrame:
        """Budget detail with code_norm, market, entity, currency, divisor and amount_eur."""
        df = B.normalize_keys(self.table("budget_detail"))
        df = B.derive_budget_entity(df)
        return B.convert_budget_currency(df)
