"""Approximate frequent values with a mergeable sketch, in a single pass and without shuffling the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

# Merge sketches in two stages so that no single task receives one from every input partition.
SKETCH_GROUPS = 64
# Maximum number of counters supported by Spark's sketch.
MAX_COUNTERS = 1_000_000


def approx_frequent_values(
    df: DataFrame, value: Column, min_support: float, error: float
) -> DataFrame:
    """Return each `value` with a frequency of at least `min_support`, its approximate `count` and the total `all_rows`.

    `min_support` and `error` are fractions of the total row count. Each count is off by less than `error * all_rows`.
    """
    # The count error of a frequent-items sketch with m counters is at most 3.5 / m of the total row count.
    num_counters = min(round(10 / error), MAX_COUNTERS)
    top_k = round(1 / (min_support - error)) + 1
    partial_sketches = (
        df.select(value.alias("value"))
        .groupBy((spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
    )
    # Without a grouping key, an empty partition would yield an empty sketch, which Spark cannot merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("all_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("top"),
    )
    frequent = merged.select(inline("top").alias("value", "count"), "all_rows")
    return frequent.filter(col("count") >= col("all_rows") * (min_support - error / 2))
