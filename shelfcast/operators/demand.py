"""Per-product demand metrics: daily totals, averages and recent sales velocity.

Order lines are partially aggregated before the shuffle, so even a best seller shuffles one row per day
and task. The result has at most one row per product and date, which bounds every window in this module.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from shelfcast.functions.dates import subtract_days, month_start
from shelfcast.functions.formulas import coalesce_zero
from shelfcast.functions.parsing import format_order_time
from shelfcast.operators.cleaning import (
    get_dated_lines,
    is_string_column,
    money,
    order_time,
    get_product_sales,
)
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.session import checkpoint, estimate_num_partitions


def daily_sku_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return Window.partitionBy("sku").orderBy("ds")


def daily_sales(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate units sold (`y`) and any `extra_aggs` by `sku` and date (`ds`). Dates without lines are omitted."""
    grouped = sales.groupBy("sku", col("created_at").cast("date").alias("ds"))
    return grouped.agg(F.sum("quantity").alias("y"), *extra_aggs)


def aggregate_sales_by_timestamp(sales: DataFrame) -> DataFrame:
    """Sum units sold by product and exact order timestamp."""
    return sales.groupBy("sku", "created_at").agg(F.sum("quantity").alias("quantity"))


def summarize_sales(daily: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each product's average units per sale day, number of sale days and any `extra_aggs`."""
    return daily.groupBy("sku").agg(
        avg("y").alias("avg_daily_sales"), count("*").alias("days_sold"), *extra_aggs
    )


def enough_history(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a predicate that is true when `days_sold` meets the minimum required for a forecast."""
    return col("days_sold") >= policy.min_sale_days


def filter_min_history(daily: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep the daily rows of products with enough history to forecast, adding `row_no` and `days_sold`."""
    full_window = daily_sku_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily.withColumns(
        {
            "row_no": row_number().over(daily_sku_window()).cast("bigint"),
            "days_sold": count("*").over(full_window),
        }
    ).filter(enough_history(policy))


def latest_order_time(lines: DataFrame) -> Column:
    """Return the latest valid order time as a scalar subquery. Plans use this as their as-of time instead of today."""
    return lines.agg(F.max(order_time(lines))).scalar()


def latest_sale_date(daily: DataFrame) -> Column:
    """Return the latest sale date across all products as a scalar subquery."""
    # Referencing `y` lets the subquery reuse the main query's shuffle, so the order lines are scanned only once.
    return daily.agg(F.max(struct("ds", "y"))["ds"]).scalar()


def get_recent_sales(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY, clock: DataFrame | None = None
) -> DataFrame:
    """Return the product sales within the velocity window, which ends at the latest order time.

    `created_at` is compared without casting, since valid timestamps also sort correctly as strings. This
    allows predicate pushdown to skip older row groups, and partition pruning if the lines have an
    `order_month`. `clock` is an optional smaller DataFrame with the same maximum `created_at`.
    """
    has_order_month = "order_month" in lines.columns
    month = col("order_month")
    if clock is None:
        clock = (
            lines.filter(month == lines.agg(F.max(month)).scalar())
            if has_order_month
            else lines
        )
    window_start = subtract_days(F.max(order_time(clock)), policy.velocity_days)
    if has_order_month:
        lines = lines.filter(month >= clock.agg(month_start(window_start)).scalar())
    if is_string_column(lines, "created_at"):
        window_start = format_order_time(window_start)
    return get_product_sales(
        lines.filter(col("created_at") >= clock.agg(window_start).scalar())
    )


def sales_velocity(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY, clock: DataFrame | None = None
) -> DataFrame:
    """Compute each product's `recent_units` and `units_per_day` over the full velocity window."""
    units = F.sum("quantity")
    per_product = get_recent_sales(lines, policy, clock).groupBy("sku")
    return per_product.agg(
        units.alias("recent_units"),
        (units / policy.velocity_days).alias("units_per_day"),
    )


def aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    """Return `daily_sales` with each day's latest `created_at`.

    Lines without a SKU are kept because one of them may have the latest order time.
    """
    return daily_sales(get_dated_lines(lines), F.max("created_at").alias("created_at"))


def build_demand_profile(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY, daily: DataFrame | None = None
) -> DataFrame:
    """Return each product's sales summary, latest daily total (`last_y`) and velocity (null without recent sales).

    Scans the full history once, unless `daily` supplies the output of `aggregate_daily_totals`, and the
    recent history once. The result is checkpointed so that planning can reuse it without recomputation.
    """
    daily = aggregate_daily_totals(lines) if daily is None else daily
    max_created_at = F.max("created_at").alias("created_at")
    summary = checkpoint(
        summarize_sales(daily, max_created_at, max_by("y", "ds").alias("last_y"))
    )
    velocity = sales_velocity(lines, policy, clock=summary)
    return checkpoint(
        summary.dropna(subset="sku").drop("created_at").join(velocity, "sku", "left")
    )


def compute_velocity_cutoff(
    velocity: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the number of recently sold `skus` and the velocity `cutoff` for fast movers."""
    return exact_quantiles(velocity, "units_per_day", [policy.fast_quantile]).select(
        col("count").alias("skus"), col("quantiles")[0].alias("cutoff")
    )


def forward_fill(column: str) -> Column:
    """Forward-fill a daily `column` with the product's last non-null value on or before the row's date."""
    return last(column, ignorenulls=True).over(
        daily_sku_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def get_daily_prices(sales: DataFrame) -> DataFrame:
    """Return the maximum `price` per product and sale day, along with a forward-filled `filled_price`."""
    grouped = sales.groupBy("sku", col("created_at").cast("date").alias("ds"))
    return grouped.agg(F.max(money(sales, "price")).alias("price")).withColumn(
        "filled_price", forward_fill("price")
    )


def sum_units_between(start: int, end: int) -> Column:
    """Sum the product's units from `start` to `end` calendar days relative to the row's `day_no`, inclusive."""
    return coalesce_zero(
        F.sum("y").over(
            Window.partitionBy("sku").orderBy("day_no").rangeBetween(start, end)
        )
    )


def _get_calendar_extent(daily: DataFrame) -> tuple[int, int]:
    """Return the dense calendar's row count and last epoch day.

    The calendar runs from each product's first sale to the latest sale of any product.
    """
    day_no = unix_date("ds")
    products = daily.groupBy("sku").agg(
        F.min(day_no).alias("first"), F.max(day_no).alias("last")
    )
    num_rows, last_day = products.agg(
        count("*") * (F.max("last") + 1) - F.sum("first"), F.max("last")
    ).first()
    return num_rows or 0, last_day or 0


def calendar_daily_sales(
    daily: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Densify daily sales from each product's first sale to the latest overall, adding 7-day units and velocity.

    The rolling sums change only when a sale enters or leaves their window, so they are computed at those
    change points and forward-filled to the day before the next one. The data is repartitioned by SKU with
    a partition count based on the dense calendar, which is far larger than the sparse input. This also
    bounds the task size of downstream per-product windows and aggregations.
    """
    num_rows, last_day = _get_calendar_extent(daily)
    day_no = col("day_no")
    last_day_no = lit(last_day)
    change_points = (
        daily.repartition(estimate_num_partitions(daily.sparkSession, num_rows), "sku")
        .withColumn("age", explode(lit([0, 7, policy.velocity_days])))
        .groupBy("sku", (unix_date("ds") + col("age")).alias("day_no"))
        .agg(F.sum(when(col("age") == 0, col("y"))).alias("y"))
    )
    intervals = change_points.withColumns(
        {
            "units_7d": sum_units_between(-6, 0),
            "units_per_day": sum_units_between(1 - policy.velocity_days, 0)
            / policy.velocity_days,
            "eve_of_next": lead(day_no).over(Window.partitionBy("sku").orderBy(day_no))
            - 1,
        }
    )
    interval_days = when(
        day_no <= last_day_no, sequence(day_no, least("eve_of_next", last_day_no))
    )
    is_sale_day = (col("covered") == day_no) & col("y").isNotNull()
    return intervals.withColumn("covered", explode(interval_days)).select(
        "sku",
        date_from_unix_date("covered").alias("ds"),
        when(is_sale_day, col("y")).otherwise(0.0).alias("y"),
        is_sale_day.alias("sale_day"),
        "units_7d",
        "units_per_day",
    )
