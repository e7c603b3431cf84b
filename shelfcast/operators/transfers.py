"""Rebalancing of surplus stock between the shop's locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, greatest, least, lit, struct

from shelfcast.functions.formulas import to_decimal_units
from shelfcast.operators.cleaning import to_quantity
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ordering import with_running_total
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import checkpoint

# The precision is low enough that sums and differences keep their full scale.
UNITS_DECIMAL_TYPE = "decimal(25,9)"


def plan_stock_transfers(
    stock: DataFrame, daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate stock from locations above a SKU's target `level` to those below it, largest imbalances first.

    The target is `policy.coverage_days` times the SKU's average units per sale day, rounded up. Running totals
    turn deficits and surpluses into consecutive intervals, and each deficit-surplus overlap is a transfer. Each
    interval endpoint closes one overlap, which avoids a cross join of source and destination locations.
    """
    target_level = ceil(
        least(policy.coverage_days * F.sum("y") / count("*"), lit(1e15))
    ).cast("double")
    target_levels = (
        daily.groupBy("sku").agg(target_level.alias("level")).filter(col("level") > 0)
    )
    location_stock = stock.groupBy("sku", "stock_source").agg(
        F.sum(to_decimal_units(to_quantity(stock, "on_hand"))).alias("held")
    )
    deficit = (
        col("level").cast(UNITS_DECIMAL_TYPE) - col("held").try_cast(UNITS_DECIMAL_TYPE)
    ).try_cast(UNITS_DECIMAL_TYPE)
    imbalances = lookup_join(location_stock, target_levels, "sku", "inner").filter(
        deficit != 0
    )
    imbalances = imbalances.select(
        "sku",
        "stock_source",
        "level",
        (deficit > 0).alias("takes"),
        F.abs(deficit).alias("gap"),
    )

    intervals = with_running_total(
        imbalances, ["sku", "takes"], [desc("gap"), "stock_source"], col("gap")
    )
    intervals = checkpoint(intervals.withColumn("end", col("preceding") + col("gap")))
    endpoints = with_running_total(
        intervals.select("sku", "takes", "end"),
        ["sku"],
        ["end", "takes"],
        col("takes").cast("int"),
    )
    filled_deficit_count = col("preceding")
    overlaps = endpoints.select(
        "sku",
        (filled_deficit_count + 1).alias("to_place"),
        (col("place") - filled_deficit_count).alias("from_place"),
    )
    for side, is_destination in (("to", True), ("from", False)):
        interval = struct("stock_source", "level", "preceding", "end").alias(side)
        side_intervals = intervals.filter(col("takes") == is_destination).select(
            "sku", col("place").alias(f"{side}_place"), interval
        )
        overlaps = overlaps.join(side_intervals, ["sku", f"{side}_place"])

    transfer_units = least("to.end", "from.end") - greatest(
        "to.preceding", "from.preceding"
    )
    return overlaps.filter(transfer_units > 0).select(
        "sku",
        col("from.stock_source").alias("from_source"),
        col("to.stock_source").alias("to_source"),
        "to.level",
        transfer_units.cast("double").alias("units"),
    )
