"""Streaming jobs that track incoming sales against a static stock snapshot.

Both store stock and running totals in bucketed tables, so a micro-batch reads only the affected products and days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from shelfcast.functions.formulas import UNITS_DECIMAL_TYPE, to_decimal_units
from shelfcast.operators.cleaning import get_product_sales, to_quantity
from shelfcast.operators.demand import daily_sales
from shelfcast.operators.stock import (
    filter_restock_needed,
    find_candidate_stockout_days,
    find_stockout_times,
    compute_stock_coverage,
    get_stock_levels,
)
from shelfcast.plans.shop import ShopTables
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import checkpoint
from shelfcast.sources.keyed_table import BatchTable, KeyedTable
from shelfcast.sources.stores import Folder, open_folder
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    read_order_lines_stream,
    run_stream,
)

INITIAL_BATCH_ID = -1


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def _open_sum_table(
    warehouse: Warehouse, name: str, schema: str, keys: list[str]
) -> BatchTable:
    """Open a table that sums all non-key columns by key."""
    return BatchTable(warehouse, name, schema, keys, lambda df: _sum_by_keys(df, keys))


def restock_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `stream_restock_alerts`."""
    schema = "sku string, stock_source string, my_stock_qty double, avg_daily_sales double, days_coverage double"
    return KeyedTable(warehouse, "restock_alerts", schema, "sku")


def _compute_sales_deltas(
    batch_sales_df: DataFrame, known_days_df: DataFrame
) -> DataFrame:
    """Return per-product increments to `units` and `days_sold`, counting only days not in `known_days_df`."""
    flagged_df = batch_sales_df.join(
        known_days_df.withColumn("known", lit(True)), ["sku", "ds"], "left"
    )
    return flagged_df.groupBy("sku").agg(
        F.sum("y").alias("units"), count_if(col("known").isNull()).alias("days_sold")
    )


def stream_restock_alerts(
    spark: SparkSession,
    input_folder: Folder,
    output_folder: Folder | None = None,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain stock rows with under 15 days of coverage in `restock_alerts`, deleting resolved alerts.

    Alerts are initialised from the first run's stock snapshot alone. Each micro-batch re-evaluates the products it contains.
    """
    target = open_folder(spark, output_folder)
    alerts_table = restock_alerts(target)
    stock_table = BatchTable(
        target,
        "alert_stock",
        "sku string, stock_source string, on_hand double",
        ["sku"],
    )
    sale_days_table = BatchTable(
        target,
        "alert_sale_days",
        "ds date, sku string",
        ["ds", "sku"],
        lambda df: df.distinct(),
    )
    totals_table = _open_sum_table(
        target,
        "alert_sales_totals",
        "sku string, units double, days_sold bigint",
        ["sku"],
    )

    def find_low_stock(skus_df: DataFrame | None) -> DataFrame:
        summary_df = totals_table.read(skus_df).withColumn(
            "avg_daily_sales", col("units") / col("days_sold")
        )
        return filter_restock_needed(
            compute_stock_coverage(stock_table.read(skus_df), summary_df, policy)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sales_df = checkpoint(daily_sales(get_product_sales(batch_df)))
        affected_skus_df = batch_sales_df.select("sku").distinct()
        # Update the totals first, because their deltas depend on the sale days recorded before this batch.
        totals_table.add(
            batch_id,
            _compute_sales_deltas(
                batch_sales_df, sale_days_table.read(batch_sales_df.select("ds", "sku"))
            ),
        )
        sale_days_table.add(batch_id, batch_sales_df)
        alerts_table.apply(
            batch_id, find_low_stock(affected_skus_df), cleared=affected_skus_df
        )

    if alerts_table.last_batch() is None:
        stock_df = ShopTables(spark, input_folder).stock
        stock_table.add(
            INITIAL_BATCH_ID,
            stock_df.withColumn("on_hand", to_quantity(stock_df, "on_hand")),
        )
        alerts_table.apply(INITIAL_BATCH_ID, find_low_stock(None))
    run_stream(
        read_order_lines_stream(open_folder(spark, input_folder), pace),
        alerts_table.name,
        target,
        process_batch,
        pace,
    )
    return alerts_table.read()


def stock_depletion(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `stream_stock_depletion`."""
    schema = "sku string, opening double, remaining double, sold_out_at timestamp_ntz"
    return KeyedTable(warehouse, "stock_depletion", schema, ["sku"])


def _aggregate_exact_sales(order_lines_df: DataFrame) -> DataFrame:
    """Sum `quantity` and decimal `units` by product and order time, adding `ds` and `outflow` (units floored at zero)."""
    sales_df = get_product_sales(order_lines_df).select(
        "sku", "created_at", "quantity", to_decimal_units("quantity").alias("units")
    )
    derived_columns = {
        "ds": col("created_at").cast("date"),
        "outflow": greatest("units", lit(0)),
    }
    return _sum_by_keys(sales_df, ["sku", "created_at"]).withColumns(derived_columns)


def stream_stock_depletion(
    spark: SparkSession,
    input_folder: Folder,
    output_folder: Folder | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain each product's remaining stock (opening stock minus sales) and stockout time in `stock_depletion`.

    Stockouts are based on event time, so a late line or a return can move or cancel one. They are found with
    a cumulative decimal sum, so neither fractional quantities nor batch boundaries affect the result.
    """
    target = open_folder(spark, output_folder)
    depletion_table = stock_depletion(target)
    stock_table = _open_sum_table(
        target,
        "depletion_stock",
        f"sku string, opening double, stocked {UNITS_DECIMAL_TYPE}",
        ["sku"],
    )
    daily_schema = f"sku string, ds date, quantity double, units {UNITS_DECIMAL_TYPE}, outflow {UNITS_DECIMAL_TYPE}"
    daily_sales_table = _open_sum_table(
        target, "depletion_days", daily_schema, ["sku", "ds"]
    )
    event_schema = (
        f"ds date, sku string, created_at timestamp_ntz, units {UNITS_DECIMAL_TYPE}"
    )
    sale_events_table = _open_sum_table(
        target, "depletion_times", event_schema, ["ds", "sku", "created_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sales_df = checkpoint(_aggregate_exact_sales(batch_df))
        sale_events_table.add(batch_id, batch_sales_df)
        daily_sales_table.add(
            batch_id, _sum_by_keys(batch_sales_df.drop("created_at"), ["sku", "ds"])
        )
        stock_df, history_df = (
            checkpoint(table.read(batch_sales_df.select("sku")))
            for table in (stock_table, daily_sales_table)
        )
        candidate_days_df = checkpoint(
            find_candidate_stockout_days(history_df, stock_df)
        )
        stockouts_df = find_stockout_times(
            sale_events_table.read(candidate_days_df.select("ds", "sku")),
            candidate_days_df,
        )
        depletion_df = stock_df.join(
            _sum_by_keys(history_df.select("sku", "quantity"), ["sku"]), "sku"
        ).join(stockouts_df, "sku", "left")
        depletion_table.apply(
            batch_id,
            depletion_df.withColumn("remaining", col("opening") - col("quantity")),
        )

    opening_stock_df = (
        get_stock_levels(ShopTables(spark, input_folder).stock)
        .toDF("sku", "opening")
        .withColumn("stocked", to_decimal_units("opening"))
    )
    stock_table.add(INITIAL_BATCH_ID, _sum_by_keys(opening_stock_df, ["sku"]))
    run_stream(
        read_order_lines_stream(open_folder(spark, input_folder), pace),
        depletion_table.name,
        target,
        process_batch,
        pace,
    )
    return depletion_table.read()
