"""Jobs that feed the sales dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.dates import month_start
from shelfcast.operators import dashboards, demand
from shelfcast.operators.cleaning import get_dated_lines
from shelfcast.plans.shop import ShopTables
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.sources.stores import Location, open_store


def sales_dashboard(
    spark: SparkSession, data: Location, out: Location | None = None
) -> DataFrame:
    """Aggregate orders, products, units and revenue by day, by month and overall. Overwrites `sales_dashboard`."""
    metrics = dashboards.sales_dashboard(get_dated_lines(ShopTables(spark, data).lines))
    return open_store(spark, out).replace("sales_dashboard", metrics)


def top_sellers_by_month(
    spark: SparkSession, data: Location, top_n: int = 20
) -> DataFrame:
    """Return each month's best-selling products, with their share and previous month's units."""
    return dashboards.top_sellers_by_month(ShopTables(spark, data).sales, top_n)


def revenue_classes(spark: SparkSession, data: Location) -> DataFrame:
    """Classify products by cumulative revenue (ABC analysis): the first 80%, the next 15% and the rest."""
    return dashboards.classify_by_revenue(ShopTables(spark, data).sales)


def approx_monthly_reach(spark: SparkSession, data: Location) -> DataFrame:
    """Return approximate distinct counts of orders, customers and products, per month and overall."""
    return dashboards.approx_monthly_reach(
        get_dated_lines(ShopTables(spark, data).lines)
    )


def approx_top_sellers(spark: SparkSession, data: Location) -> DataFrame:
    """Return products that appear in at least 0.5% of order lines, with approximate counts."""
    return dashboards.approx_top_sellers(ShopTables(spark, data).lines)


def approx_velocity_cutoff(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the fast-seller cutoff and other sales velocity quantiles without a global sort."""
    velocity = demand.sales_velocity(ShopTables(spark, data).lines, policy)
    quantiles = dashboards.approx_quantiles(
        velocity, [], "units_per_day", (50, 60, 75, 90, 99)
    )
    return quantiles.withColumnsRenamed({"count": "skus", "quantile": "cutoff"})


def approx_daily_demand_quantiles(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate monthly p50, p90 and p99 of SKU-level daily demand, as a check on safety stock."""
    daily = ShopTables(spark, data).daily.withColumn(
        "order_month", month_start(col("ds"))
    )
    quantiles = dashboards.approx_quantiles(daily, ["order_month"], "y", (50, 90, 99))
    return quantiles.withColumnsRenamed({"count": "sku_days", "quantile": "units"})
