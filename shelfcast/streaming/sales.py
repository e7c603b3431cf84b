"""Streaming jobs that incrementally update sales aggregates from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    next_day,
)

from shelfcast.functions.dates import hour_start
from shelfcast.functions.formulas import coalesce_zero
from shelfcast.functions.parsing import MONEY_DECIMAL_TYPE
from shelfcast.operators.cleaning import get_dated_lines, money, get_product_sales
from shelfcast.operators.demand import daily_sales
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
    upsert_stream,
)


def live_daily_sales(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `stream_daily_sales`."""
    return KeyedTable(
        warehouse, "live_daily_sales", "sku string, ds date, y double", ["sku", "ds"]
    )


def stream_daily_sales(
    spark: SparkSession,
    input_folder: Folder,
    output_folder: Folder | None = None,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert units sold per product and day into `live_daily_sales`, including arbitrarily late data."""
    target = open_folder(spark, output_folder)
    daily_sales_df = daily_sales(
        get_product_sales(
            read_order_lines_stream(open_folder(spark, input_folder), trigger_config)
        )
    )
    return upsert_stream(
        daily_sales_df, live_daily_sales(target), target, trigger_config
    )


def weekly_velocity(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `stream_sales_velocity`."""
    schema = "sku string, window_end date, units double, units_per_day double"
    return KeyedTable(warehouse, "weekly_velocity", schema, ["sku", "window_end"])


def stream_sales_velocity(
    spark: SparkSession,
    input_folder: Folder,
    output_folder: Folder | None = None,
    policy: Policy = DEFAULT_POLICY,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert each product's sales velocity over the 30 days before every Monday into `weekly_velocity`."""
    target = open_folder(spark, output_folder)
    order_date = col("created_at").cast("date")
    total_units = F.sum("quantity")
    first_monday = next_day(order_date, "Monday")
    window_ends = array(
        *(
            date_add(first_monday, offset)
            for offset in range(0, policy.velocity_days, 7)
        )
    )
    velocity_df = (
        get_product_sales(
            read_order_lines_stream(open_folder(spark, input_folder), trigger_config)
        )
        .withColumn("window_end", explode(window_ends))
        .filter(datediff("window_end", order_date) <= policy.velocity_days)
        .groupBy("sku", "window_end")
        .agg(
            total_units.alias("units"),
            (total_units / policy.velocity_days).alias("units_per_day"),
        )
    )
    return upsert_stream(velocity_df, weekly_velocity(target), target, trigger_config)


def hourly_dashboard(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `stream_hourly_dashboard`."""
    schema = "hour_start timestamp_ntz, order_count bigint, takings decimal(18,2)"
    return KeyedTable(warehouse, "hourly_dashboard", schema, ["hour_start"])


def _aggregate_order_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "order_id").agg(
        F.max(money(rows, "total")).alias("total")
    )


def stream_hourly_dashboard(
    spark: SparkSession,
    input_folder: Folder,
    output_folder: Folder | None = None,
    trigger_config: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert hourly order counts and revenue into `hourly_dashboard`, deduplicating reloaded orders.

    There are too many orders to keep in streaming state indefinitely. Instead, each micro-batch adds
    its orders to `hourly_orders`, and the affected hours are recomputed from that table.
    """
    target = open_folder(spark, output_folder)
    dashboard_table = hourly_dashboard(target)
    schema = "hour_start timestamp_ntz, order_id bigint, total decimal(18,2)"
    orders_table = BatchTable(
        target,
        "hourly_orders",
        schema,
        ["hour_start", "order_id"],
        _aggregate_order_totals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_lines_df = get_dated_lines(batch_df.filter(col("order_id").isNotNull()))
        batch_orders_df = checkpoint(
            _aggregate_order_totals(
                dated_lines_df.withColumn("hour_start", hour_start(col("created_at")))
            )
        )
        orders_table.add(batch_id, batch_orders_df)
        orders_by_hour = orders_table.read(
            batch_orders_df.select("hour_start")
        ).groupBy("hour_start")
        revenue = F.sum(coalesce_zero("total")).try_cast(MONEY_DECIMAL_TYPE)
        dashboard_table.apply(
            batch_id,
            orders_by_hour.agg(
                count("*").alias("order_count"), revenue.alias("takings")
            ),
        )

    run_stream(
        read_order_lines_stream(open_folder(spark, input_folder), trigger_config),
        dashboard_table.name,
        target,
        process_batch,
        trigger_config,
    )
    return dashboard_table.read()
