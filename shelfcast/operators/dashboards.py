"""Shop-wide sales metrics: exact aggregates, and approximations from fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.dates import format_year_month, month_start
from shelfcast.functions.formulas import coalesce_zero
from shelfcast.functions.parsing import MONEY_DECIMAL_TYPE
from shelfcast.operators.cleaning import money
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.sketches import approx_frequent_values

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def _count_distinct_by_period(
    daily: DataFrame, key: str, output_column: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Count distinct `key` values per day, per month and overall, given one input row per key and day.

    Each key is counted only on its first day in a period, which turns the distinct counts into plain sums.
    """
    day = col("day")
    previous_day = lag("day").over(Window.partitionBy(key).orderBy("day"))
    is_first = {
        "day": lit(True),
        "month": ~month_start(previous_day).eqNullSafe(month_start(day)),
        "all": previous_day.isNull(),
    }
    flags = {
        f"new_{grain}": condition & col(key).isNotNull()
        for grain, condition in is_first.items()
    }
    totals = [F.sum(column).alias(column) for column in sum_columns]
    per_day = (
        daily.withColumns(flags)
        .groupBy(day)
        .agg(*(count_if(flag).alias(flag) for flag in flags), *totals)
    )
    labels = {
        "day": day.cast("string"),
        "month": format_year_month(day),
        "all": lit("all"),
    }
    periods = [
        struct(
            lit(grain).alias("grain"),
            label.alias("period"),
            col(f"new_{grain}").alias(output_column),
        )
        for grain, label in labels.items()
    ]
    exploded = per_day.select(inline(array(*periods)), *sum_columns)
    return exploded.groupBy("grain", "period").agg(
        F.sum(output_column).alias(output_column), *totals
    )


def sales_dashboard(dated_lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct orders and products, units and revenue per day, per month and overall."""
    day = col("created_at").cast("date").alias("day")
    revenue = col("quantity") * coalesce_zero(
        money(dated_lines, "price").cast("double")
    )
    product_days = dated_lines.groupBy(day, "sku").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(revenue).alias("revenue"),
    )
    products = _count_distinct_by_period(
        product_days, "sku", "sku_count", ["lines", "units", "revenue"]
    )
    orders = _count_distinct_by_period(
        dated_lines.select(day, "order_id").distinct(), "order_id", "order_count"
    )
    return products.join(orders, ["grain", "period"]).select(
        "grain", "period", "lines", "order_count", "sku_count", "units", "revenue"
    )


def top_sellers_by_month(sales: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` products by units sold, with their unit share and previous month's units."""
    monthly_groups = sales.groupBy(
        month_start(col("created_at")).alias("order_month"), "sku"
    )
    monthly = monthly_groups.agg(F.sum("quantity").alias("units")).filter(
        col("order_month").isNotNull()
    )
    sku_window = Window.partitionBy("sku").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(sku_window) == add_months(
        "order_month", -1
    )
    # Spark pushes the limit on `place` down to each task, before the shuffle by month.
    top_sellers = (
        monthly.withColumn(
            "previous_units",
            coalesce_zero(when(is_consecutive_month, lag("units").over(sku_window))),
        )
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("order_month").orderBy(desc("units"), "sku")
            ),
        )
        .filter(col("place") <= top_n)
    )
    totals = monthly.groupBy("order_month").agg(F.sum("units").alias("all_units"))
    return top_sellers.join(totals, "order_month").select(
        "order_month",
        "place",
        "sku",
        "units",
        try_divide("units", "all_units").alias("unit_share"),
        "previous_units",
    )


def classify_by_revenue(
    sales: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign each a class using ABC analysis.

    A product is in class A if higher-ranked products account for less than `a_pct` percent of total revenue,
    and likewise for B with `b_pct`. Revenue is summed as decimals, so ties and class boundaries are exact.
    """
    revenue = col("revenue")
    scaled_preceding_revenue = col("preceding") * 100
    line_revenue = col("quantity").try_cast("decimal(18,6)") * money(sales, "price")
    products = (
        sales.groupBy("sku")
        .agg(F.sum(line_revenue).try_cast(MONEY_DECIMAL_TYPE).alias("revenue"))
        .filter(revenue > 0)
    )
    total_revenue = col("overall")
    return with_running_total(products, [], [revenue.desc(), "sku"], revenue).select(
        "sku",
        "place",
        revenue,
        ((col("preceding") + revenue).cast("double") / total_revenue).alias(
            "cumulative_share"
        ),
        when(scaled_preceding_revenue < total_revenue * a_pct, "A")
        .when(scaled_preceding_revenue < total_revenue * b_pct, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact non-null `count` and approximate `quantile` of `column` for each key and `quantile_pct`."""
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(*keys).agg(
        count(column).alias("count"), estimates.alias("estimates")
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = aggregated.select(
        "*", explode(estimates_by_percentile).alias("quantile_pct", "quantile")
    )
    return exploded.select(*keys, "quantile_pct", "count", "quantile")


def approx_monthly_reach(dated_lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, and overall by merging the monthly HLL sketches."""
    distinct_columns = {
        "order_count": col("order_id"),
        "customer_count": nullif("customer_name", lit("")),
        "sku_count": col("sku"),
    }
    # Hash the values because the sketch would skip the empty string, which is a valid SKU.
    sketches = [
        hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, value in distinct_columns.items()
    ]
    monthly_sketches = dated_lines.groupBy(
        month_start(col("created_at")).alias("month")
    ).agg(count("*").alias("lines"), *sketches)
    periods = monthly_sketches.withColumn(
        "period", explode(array(format_year_month(col("month")), lit("all")))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in distinct_columns
    ]
    return periods.groupBy("period").agg(F.sum("lines").alias("lines"), *estimates)


def approx_top_sellers(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return every product on at least `min_share` of the lines, with count error below `max_error` times the line total."""
    frequent = approx_frequent_values(
        lines.filter(col("sku").isNotNull()), col("sku"), min_share, max_error
    )
    return frequent.toDF("sku", "line_count", "all_lines")
