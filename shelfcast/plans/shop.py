"""The shop's source tables and the derived demand DataFrames shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, demand
from shelfcast.policy import Policy
from shelfcast.session import checkpoint, shuffles_sized_for
from shelfcast.sources.stores import Location, open_store


class ShopTables:
    """DataFrames for the tables at one location. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data: Location) -> None:
        self._store = open_store(spark, data)

    def _table(self, name: str) -> DataFrame:
        return cleaning.normalize_columns(self._store.read(name))

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines, one row per line item and load."""
        return self._table("order_lines")

    @cached_property
    def offers(self) -> DataFrame:
        """Supplier master data, one row per offer."""
        return self._table("supplier_master")

    @cached_property
    def stock(self) -> DataFrame:
        """The shop's inventory, one row per stock list entry."""
        return self._table("my_stock")

    @cached_property
    def trends(self) -> DataFrame:
        """Trend data, one row per market observation."""
        return self._table("trend_data")

    @cached_property
    def sales(self) -> DataFrame:
        """Order lines that have a product and a valid timestamp."""
        return cleaning.get_product_sales(self.lines)

    @cached_property
    def daily(self) -> DataFrame:
        """Units sold per product and date."""
        return demand.daily_sales(self.sales)

    @cached_property
    def summary(self) -> DataFrame:
        """Number of days with sales and average sales per product."""
        return demand.summarize_sales(self.daily)

    def calendar(self, policy: Policy) -> DataFrame:
        """Return `daily` with missing dates filled in. Lines are aggregated once, with shuffles sized by row count."""
        with shuffles_sized_for(self.lines.sparkSession, self.lines.count()):
            return demand.calendar_daily_sales(checkpoint(self.daily), policy)
