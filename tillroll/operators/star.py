"""The star schema, and the join of sales to products and stores that all reports build on."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, expr, lit

from tillroll.operators.joins import lookup
from tillroll.schemas import ONLINE, TABLES
from tillroll.sources.scratch import materialize

# Start and end date, both inclusive.
Period = tuple[date, date]


def ordered_during(periods: Sequence[Period]) -> Column:
    """Return a predicate matching sales whose order date falls in any of the periods."""
    return reduce(
        or_, (F.col("order_date").between(*period) for period in periods), lit(False)
    )


class Star:
    """The five cleaned tables. Each is loaded by name through `read_table`, once, on first access.

    Sources that support date pruning of sales can provide `read_periods`.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        read_periods: Callable[[Sequence[Period]], DataFrame] | None = None,
    ):
        self.table = cache(read_table)
        self._open_periods = read_periods or (
            lambda periods: self.sales.filter(ordered_during(periods))
        )
        self._product_totals: DataFrame | None = None
        self._revenue_totals: DataFrame | None = None

    @classmethod
    def of(cls, **tables: DataFrame) -> Self:
        """Build a `Star` from cleaned DataFrames. Only the tables that a report reads are required."""
        return cls(tables.__getitem__)

    @property
    def sales(self) -> DataFrame:
        return self.table("sales")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def exchange_rates(self) -> DataFrame:
        return self.table("exchange_rates")

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables, keyed by name."""
        return {name: self.table(name) for name in TABLES}

    def with_sales(self, sales: DataFrame) -> "Star":
        """Return a copy with the same dimensions and different sales, such as a streaming micro-batch."""
        star = Star(lambda name: sales if name == "sales" else self.table(name))
        star._product_totals = self._product_totals
        return star

    def during(self, periods: Sequence[Period]) -> "Star":
        """Return a copy with sales filtered to order dates within `periods`."""
        return self.with_sales(self._open_periods(periods))

    def with_stored_dimensions(self) -> "Star":
        """Return a copy with stores and product totals materialized, for jobs that join them repeatedly."""
        stores = materialize(self.stores)
        star = Star(lambda name: stores if name == "stores" else self.table(name))
        star._product_totals = materialize(self.product_totals())
        return star

    def with_revenue_totals(self, totals: DataFrame) -> "Star":
        """Return a copy that rolls up coarser-grained totals from a materialized `revenue_by` result."""
        star = Star(self.table)
        star._revenue_totals = totals
        return star

    def ignoring_case(self) -> "Star":
        """Return a copy whose string columns use a case- and accent-insensitive collation, as in many databases."""

        def read_collated(name: str) -> DataFrame:
            string_columns = TABLES[name].columns_of("string")
            return self.table(name).withColumns(
                {col: collate(col, "UNICODE_CI_AI") for col in string_columns}
            )

        return Star(read_collated)

    def product_totals(self, *attributes: str) -> DataFrame:
        """Aggregate products to one row per key and `attributes`, with row counts and summed amounts."""
        if self._product_totals is not None and not attributes:
            return self._product_totals
        return self.products.groupBy("product_key", *attributes).agg(
            expr("count(*) AS product_rows"),
            expr("count(unit_price_usd) AS priced_rows"),
            expr("sum(bigint(unit_price_usd * 100)) AS unit_price_cents"),
            expr("sum(bigint(unit_cost_usd * 100)) AS unit_cost_cents"),
        )

    def store_totals(self, *attributes: str) -> DataFrame:
        """Aggregate stores to one row per key and `attributes`, which may include `channel`."""
        stores = self.stores.withColumn(
            "channel", expr(f"if(state = '{ONLINE}', 'Online', 'Physical')")
        )
        return stores.groupBy("store_key", *attributes).agg(
            expr("count(*) AS store_rows")
        )

    def lines(self, *columns: str) -> DataFrame:
        """Inner-join sales to products and stores, adding the requested dimension `columns`.

        Key uniqueness is not enforced, so a sale yields one *line* per combination of matching product
        and store rows. A sale's lines with equal `columns` are represented by one weighted row, which stops
        a key with a million duplicates from fanning out the fact table. In addition to the sales columns,
        `month_start` and `order_year`, each row has:

        * `line_count`: the number of lines it represents;
        * `revenue_cents`, `cost_cents`: the totals over those lines, null if no line has a value;
        * `priced_units`: the total quantity of the lines that have a price.
        """
        return self._with_products(self._with_stores(columns), columns)

    def product_lines(self, *columns: str) -> DataFrame:
        """Return `lines` with only `product_key`, `columns` and the totals.

        Sales are pre-aggregated by product before the product join. Use this for high-cardinality product
        columns, such as names and prices: a duplicate key with a million distinct names would otherwise
        fan out each of its sales to a million rows.
        """
        sales = self._with_stores(columns)
        totals = sales.groupBy(
            "product_key", *(name for name in columns if name in sales.columns)
        ).agg(expr("sum(store_rows) AS store_rows"), expr("sum(units) AS units"))
        return self._with_products(totals, columns)

    def revenue_by(self, *columns: str) -> DataFrame:
        """Sum `revenue_cents` for each combination of `columns` that has lines. Nulls form their own group."""
        source = self._revenue_totals
        if source is None or not {*columns} <= {*source.columns}:
            source = self.lines(*columns)
        return source.groupBy(*columns).agg(
            F.sum("revenue_cents").alias("revenue_cents")
        )

    def _with_stores(self, columns: Sequence[str]) -> DataFrame:
        store_columns = {"channel", *self.stores.columns} - {*self.sales.columns}
        stores = self.store_totals(*(name for name in columns if name in store_columns))
        return lookup(self.sales, stores, "store_key").selectExpr(
            "*",
            "trunc(order_date, 'month') AS month_start",
            "year(order_date) AS order_year",
            "quantity * store_rows AS units",
        )

    def _with_products(self, sales: DataFrame, columns: Sequence[str]) -> DataFrame:
        product_columns = {*self.products.columns} - {*sales.columns}
        products = self.product_totals(
            *(name for name in columns if name in product_columns)
        )
        return lookup(sales, products, "product_key").selectExpr(
            "*",
            "store_rows * product_rows AS line_count",
            "units * unit_price_cents AS revenue_cents",
            "units * unit_cost_cents AS cost_cents",
            "units * priced_rows AS priced_units",
        )
