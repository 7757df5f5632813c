"""Warehouse storage: a root directory with one subdirectory per table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year, zeroifnull

from tillroll.operators.star import Period, Star, ordered_during
from tillroll.schemas import TABLES
from tillroll.sources.catalog import is_registered_as, register_table
from tillroll.sources.exports import read_star
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import scratch_folder
from tillroll.sources.tables import Layout, Partitioning, Table


def month_partition(date_col: str) -> Column:
    """Return the month as a yyyyMM integer such as 202401, or 0 if the date is null."""
    return zeroifnull(year(date_col) * 100 + F.month(date_col))


_BY_ORDER_MONTH = Partitioning("order_month", lambda: month_partition("order_date"))
_CUSTOMER_BUCKETS = 16
_BY_CUSTOMER = Partitioning(
    "key_bucket", lambda: pmod(F.hash("customer_key"), lit(_CUSTOMER_BUCKETS))
)

_DEFAULT_LAYOUTS = {"sales": Layout(_BY_ORDER_MONTH), "customers": Layout(_BY_CUSTOMER)}

# Clustering and Bloom filters take the place of database indexes.
_CLUSTERED_LAYOUTS = {
    "sales": Layout(
        _BY_ORDER_MONTH,
        cluster_by=("store_key", "product_key", "customer_key"),
        bloom_filters=("customer_key", "product_key"),
    ),
    "exchange_rates": Layout(cluster_by=("rate_date", "currency")),
}
_CLUSTERED_METADATA = {"layout": "clustered"}
# Directory with an empty marker file for each catalog database in which the tables are registered.
_PUBLISHED = "_published"


class Warehouse:
    """The tables stored under `root`. Without a root, the warehouse is temporary and scoped to the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_trial = not root
        self.root = str(root or scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the table `name`, which need not exist yet."""
        table = self._table(name, _DEFAULT_LAYOUTS.get(name, Layout()))
        if name in _CLUSTERED_LAYOUTS and table.has(_CLUSTERED_METADATA):
            return self._table(name, _CLUSTERED_LAYOUTS[name])
        return table

    def replace_clustered(self, name: str, df: DataFrame) -> None:
        """Overwrite `sales` or `exchange_rates`, clustered for key lookups. Later writes preserve the layout."""
        self._table(name, _CLUSTERED_LAYOUTS[name]).replace(df, _CLUSTERED_METADATA)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def star(self) -> Star:
        """Return the five stored tables as a star schema for reporting."""
        return Star(self.read, self._sales_during)

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read sales ordered from `start_date` to `end_date` inclusive, scanning only those months' partitions."""
        return self._sales_during([(start_date, end_date)])

    def publish_tables(self, database: str) -> None:
        """Register the five tables in a catalog `database`. Later writes keep the catalog entries in sync."""
        folder = Folder(self.spark, self.root)
        if not folder.contains(f"{_PUBLISHED}/{database}"):
            folder.create_text(f"{_PUBLISHED}/{database}", "")
        for name in TABLES:
            register_table(self.table(name), database, name)

    def _table(self, name: str, layout: Layout) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", layout, partial(self._follow, name)
        )

    def _follow(self, name: str, table: Table) -> None:
        for database in (
            Folder(self.spark, self.root).names(_PUBLISHED) if name in TABLES else ()
        ):
            if is_registered_as(table, database, name):
                register_table(table, database, name)

    def _sales_during(self, periods: Sequence[Period]) -> DataFrame:
        table = self.table("sales")
        bounds = [[day.year * 100 + day.month for day in period] for period in periods]
        version = table.version()
        months = [
            month
            for month in version.partitions()
            if any(start <= month <= end for start, end in bounds)
        ]
        return table.read(
            months,
            version,
            col(_BY_ORDER_MONTH.name).isin(months) & ordered_during(periods),
        )


def open_star(spark: SparkSession, path: str) -> Star:
    """Load the star schema from `path`, which may be a warehouse or a directory of exports."""
    is_warehouse = Folder(spark, path).contains("sales")
    return Warehouse(spark, path).star() if is_warehouse else read_star(spark, path)
