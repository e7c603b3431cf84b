"""Jobs that compute demand metrics."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baskets, demand, orders
from shelfcast.plans.shop import ShopTables
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import shuffles_sized_for
from shelfcast.sources.stores import Location


def daily_sales(spark: SparkSession, data: Location) -> DataFrame:
    """Return units sold per SKU and date, the base time series for all reports and per-SKU forecasts."""
    return ShopTables(spark, data).daily


def sales_summary(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each SKU's average units per sale day and whether it has enough history to forecast."""
    return ShopTables(spark, data).summary.withColumn(
        "enough_history", demand.enough_history(policy)
    )


def sales_velocity(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each SKU's units per day over the 30 days up to the shop's latest order."""
    return demand.sales_velocity(ShopTables(spark, data).lines, policy)


def velocity_cutoff(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact sales velocity threshold for fast sellers."""
    return demand.compute_velocity_cutoff(sales_velocity(spark, data, policy), policy)


def calendar_daily_sales(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily sales with missing dates zero-filled, so demand for slow sellers is not overstated."""
    return ShopTables(spark, data).calendar(policy)


def forward_fill_prices(spark: SparkSession, data: Location) -> DataFrame:
    """Return the selling price per SKU and sale day, forward-filling missing values."""
    return demand.get_daily_prices(ShopTables(spark, data).sales)


def bought_together(spark: SparkSession, data: Location) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, for joint restocking and stockout impact analysis.

    Only the latest load of each order is used. Each pair has its support, confidence in both directions and lift.
    """
    lines = ShopTables(spark, data).lines
    with shuffles_sized_for(spark, lines.count()):
        return baskets.bought_together(
            baskets.get_basket_items(orders.filter_latest_loads(lines))
        )
