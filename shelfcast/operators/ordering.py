"""Distributed running totals, row numbers, quantiles and lag/lead values that avoid single-task sorts.

A standard window sends all rows for a key to one task. These operators split each key's rows into
ordered chunks, process the chunks in parallel, and exchange only a one-row summary per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from shelfcast.functions.dates import month_start
from shelfcast.functions.formulas import coalesce_zero
from shelfcast.session import checkpoint


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add a 1-based row number (`place`), exclusive running sum (`preceding`) and total (`overall`) of `value` per key.

    Keys must be non-null. If `keys` is empty, the whole DataFrame is one group. Ties in `order_by` are
    broken arbitrarily. Chunks are range partitions, so they stay balanced regardless of skew.
    """
    # Range boundaries are resampled on every evaluation, so checkpoint to keep the chunk assignment stable.
    chunked = checkpoint(
        df.withColumn("_chunk", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_chunk")
        .withColumns(
            {"_chunk": spark_partition_id(), "_value": value, "_whole": lit(0)}
        )
    )
    group_keys = list(keys) or ["_whole"]
    chunk_keys = [*group_keys, "_chunk"]

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*group_keys).orderBy("_chunk")
    offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(count("*").alias("_rows"), F.sum("_value").alias("_sum"))
        .select(
            *chunk_keys,
            sum_preceding("_rows", group_window).alias("place"),
            sum_preceding("_sum", group_window).alias("preceding"),
            F.sum("_sum").over(Window.partitionBy(*group_keys)).alias("overall"),
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    return chunked.join(offsets, chunk_keys).select(
        *df.columns,
        (col("place") + row_number().over(chunk_window)).alias("place"),
        (col("preceding") + sum_preceding("_value", chunk_window)).alias("preceding"),
        "overall",
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based row number (`place`) within each key."""
    return with_running_total(df, keys, order_by, lit(1)).drop("preceding", "overall")


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with the `count` of non-null values and an array of linearly interpolated `quantiles`.

    Spark's `percentile` gives the same results but collects every distinct value in a single task.
    """
    value = col(column)
    histogram = with_running_total(
        df.filter(value.isNotNull()).groupBy(column).count(), [], [column], col("count")
    )

    def quantile(probability: float) -> Column:
        position = (col("overall") - 1) * probability
        lower = F.max(when(col("preceding") <= floor(position), value))
        upper = F.max(when(col("preceding") <= ceil(position), value))
        return lower + (upper - lower) * F.max(position - floor(position))

    return histogram.agg(
        coalesce_zero(F.sum("count")).alias("count"),
        array(*map(quantile, probabilities)).alias("quantiles"),
    )


def with_series_neighbours(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    num_lags: int,
    num_leads: int,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Add a time-ordered row number per key (`row_no`) and an array of lag and lead values (`neighbours`).

    `neighbours` holds `num_lags` preceding values, the current value and `num_leads` following values,
    padded with nulls at the series boundaries. `df` must have at most one row per key and second, and
    no nulls. Each chunk is a calendar month, so it has at most 2.7 million rows regardless of sales volume.
    If `hot_keys` is given, only those keys are chunked and all others use a standard per-key window.
    """
    series_args = key, time_col, value_col, num_lags, num_leads
    if hot_keys is None:
        return _order_series_by_month(df, *series_args)
    df = df.filter(month_start(col(time_col)).isNotNull())
    if not hot_keys:
        return _order_series_by_key(df, *series_args)
    # Referencing `value_col` blocks filter pushdown below the aggregation that computes it,
    # so both branches share that aggregation's input.
    is_hot = array_contains(
        lit(list(hot_keys)), when(col(value_col).isNotNull(), col(key))
    )
    return _order_series_by_key(df.filter(~is_hot), *series_args).union(
        _order_series_by_month(df.filter(is_hot), *series_args)
    )


def _neighbour_values(value_col: str, offsets: range, window: WindowSpec) -> Column:
    return array(
        *(
            lead(value_col, offset).over(window) if offset else col(value_col)
            for offset in offsets
        )
    )


def _order_series_by_key(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    num_lags: int,
    num_leads: int,
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(time_col)
    # A union retains the aliases behind its first branch's columns. Re-alias them here, because
    # aliases retained deeper in the plan would prevent shuffle reuse.
    return df.select(
        *(col(name).alias(name) for name in df.columns),
        row_number().over(key_window).cast("bigint").alias("row_no"),
        _neighbour_values(value_col, range(-num_lags, num_leads + 1), key_window).alias(
            "neighbours"
        ),
    )


def _order_series_by_month(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    num_lags: int,
    num_leads: int,
) -> DataFrame:
    chunk_keys = [key, "_month"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(time_col)
    offsets = range(-num_lags, num_leads + 1)
    chunked = (
        df.withColumn("_month", month_start(col(time_col)))
        .filter(col("_month").isNotNull())
        .select(
            "*",
            row_number().over(chunk_window).alias("_place"),
            lead(value_col).over(chunk_window).isNull().alias("_is_last"),
            _neighbour_values(value_col, offsets, chunk_window).alias("_near"),
        )
    )

    boundaries = (
        chunked.filter((col("_place") == 1) | col("_is_last"))
        .groupBy(*chunk_keys)
        .agg(
            F.max("_place").alias("_rows"),
            array_compact(
                F.slice(min_by("_near", "_place"), num_lags + 1, num_leads)
            ).alias("_head"),
            array_compact(F.slice(max_by("_near", "_place"), 2, num_lags)).alias(
                "_tail"
            ),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_month")

    def concat_boundary_values(boundary_col: str, chunk_offsets: range) -> Column:
        empty_array = F.slice(boundary_col, 1, 0)
        return concat(
            empty_array,
            *(
                coalesce(lead(boundary_col, offset).over(key_window), empty_array)
                for offset in chunk_offsets
            ),
        )

    chunk_context = boundaries.select(
        *chunk_keys,
        "_rows",
        coalesce_zero(
            F.sum("_rows").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
        concat_boundary_values("_tail", range(-num_lags, 0)).alias("_earlier"),
        concat_boundary_values("_head", range(1, num_leads + 1)).alias("_later"),
    )

    def value_at_offset(offset: int) -> Column:
        position = col("_place") + offset
        return (
            when(position < 1, get("_earlier", array_size("_earlier") + position - 1))
            .when(position > col("_rows"), get("_later", position - col("_rows") - 1))
            .otherwise(get("_near", num_lags + offset))
        )

    return chunked.join(chunk_context, chunk_keys).select(
        *df.columns,
        (col("_offset") + col("_place")).alias("row_no"),
        array(*map(value_at_offset, offsets)).alias("neighbours"),
    )
