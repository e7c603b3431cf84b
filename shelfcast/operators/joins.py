"""Skew-resistant equi-joins that salt hot keys.

Adaptive query execution (AQE) splits a skewed partition only when both inputs come directly from a
shuffle, only on the preserved side of an outer join, and only by input size. That excludes joins to
aggregates and joins that fan out, so these functions salt the hot keys explicitly.

The target split size is a fraction of the join's average rows per task. A key is hot if it produces more
rows than that, and it gets roughly one salt per split. Every significantly skewed key is therefore salted,
and there are never more hot keys than splits. Without hot keys the joins are unsalted. Spark always
chooses the join strategy.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfcast.functions.parsing import quoted_column
from shelfcast.operators.sketches import approx_frequent_values
from shelfcast.session import checkpoint, get_shuffle_partitions

SPLITS_PER_TASK = 4
# Below this row count, splitting costs more than processing the rows in a single task.
MIN_SPLIT_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20
KEY_COUNT_COLUMN = "_key_rows"

# Maps the hash of each hot key to its number of salts.
SaltCounts = Mapping[int, int]


def estimate_hot_key_salts(df: DataFrame, key: str) -> SaltCounts:
    """Use a sketch to estimate salt counts for the `key` values, including null, that exceed the target split size."""
    num_splits = _target_split_count(df)
    frequent = approx_frequent_values(
        df, xxhash64(key), 1 / num_splits, 0.5 / num_splits
    ).collect()
    return _round_salt_counts(
        {
            key_hash: count / max(total / num_splits, MIN_SPLIT_ROWS)
            for key_hash, count, total in frequent
        }
    )


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Count rows per `key` value, checkpointing the result for reuse by `find_heavy_keys` and `many_to_many_join`."""
    return checkpoint(df.groupBy(key).agg(F.count("*").alias(KEY_COUNT_COLUMN)))


def find_heavy_keys(key_counts: DataFrame) -> list:
    """Return the keys in the output of `count_rows_by_key` whose row count exceeds the target split size."""
    split_size = key_counts.agg(
        F.sum(KEY_COUNT_COLUMN) / _target_split_count(key_counts)
    ).scalar()
    return [
        value
        for value, _ in key_counts.filter(col(KEY_COUNT_COLUMN) > split_size).collect()
    ]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Inner- or left-join `df` to a lookup table with one row per key, salting any hot keys."""
    salt_counts = estimate_hot_key_salts(df, key)
    if not salt_counts:
        return df.join(lookup_df, key, how)
    # Duplicate rows in an input partition share a salt. This is safe because they already fit in a single task.
    salted = df.withColumn(
        "_salt",
        pmod(
            F.hash(spark_partition_id(), _stable_row_hash(df)),
            _salt_count_for_key(key, salt_counts),
        ),
    )
    return salted.join(
        lookup_df.withColumn("_salt", _explode_salts(key, salt_counts)),
        [key, "_salt"],
        how,
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join two DataFrames that may both have duplicate keys. Shared columns get `_x` and `_y` suffixes.

    Hot keys are salted on both sides, which spreads their output over a grid of salt pairs. If given,
    `left_keys` is counted instead of `left`. It should be cheaper to compute, must contain each duplicate
    key at least as often as `left`, and may be empty if the keys are unique. The output of
    `count_rows_by_key` for such a DataFrame is also accepted.
    """
    shared_cols = (set(left.columns) & set(right.columns)) - {key}
    left = left.withColumnsRenamed({name: f"{name}_x" for name in shared_cols})
    right = right.withColumnsRenamed(
        {name: f"{name}_y" for name in shared_cols}
    ).filter(col(key).isNotNull())
    salt_grid = _plan_salt_grid(left if left_keys is None else left_keys, right, key)
    if salt_grid is None:
        return left.join(right, key, how)

    join_keys = [key, *salt_grid]
    left, right = (
        _salt_and_repartition(side, key, salt_col, salt_grid)
        for side, salt_col in zip((left, right), salt_grid)
    )
    joined = left.join(right.withColumn("_matched", lit(True)), join_keys, how)
    # A replicated left row always matches for at least one salt, so drop its unmatched replicas.
    should_keep = col("_matched").isNotNull() | (
        _salt_count_for_key(key, salt_grid["_right_salt"]) == 1
    )
    return joined.filter(should_keep).drop(*salt_grid, "_matched")


def build_key_filter(keys: DataFrame) -> DataFrame:
    """Deduplicate `keys` for use in a semi-join or anti-join against a large table.

    The result is broadcast if its measured size is small enough. Otherwise AQE can split skewed partitions.
    """
    distinct_keys = checkpoint(keys.distinct())
    size_bytes = (
        distinct_keys.agg(
            F.sum(octet_length(concat_ws("", *keys.columns)) + 32)
        ).first()[0]
        or 0
    )
    return (
        broadcast(distinct_keys) if size_bytes <= MAX_BROADCAST_BYTES else distinct_keys
    )


def _target_split_count(df: DataFrame) -> int:
    return SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _round_salt_counts(split_counts: Mapping[int, float]) -> SaltCounts:
    """Round salt counts up to powers of two, which keeps the salt count expression small."""
    return {
        key_hash: 1 << math.ceil(math.log2(count))
        for key_hash, count in split_counts.items()
        if count > 1
    }


def _plan_salt_grid(
    left: DataFrame, right: DataFrame, key: str
) -> dict[str, SaltCounts] | None:
    """Return the salt counts for both sides, or None if the join is small or balanced enough to run as is."""
    left_weight = col(KEY_COUNT_COLUMN) if KEY_COUNT_COLUMN in left.columns else lit(1)
    combined = left.select(xxhash64(key), left_weight, lit(0)).union(
        right.select(xxhash64(key), lit(0), lit(1))
    )
    count_aggs = (
        greatest(F.sum(side), lit(1)).cast("double").alias(side)
        for side in ("lefts", "rights")
    )
    key_counts = (
        combined.toDF("value", "lefts", "rights").groupBy("value").agg(*count_aggs)
    )
    observation = Observation()
    metrics = expr("sum(lefts + rights) AS inputs"), expr("sum(pairs) AS pairs")
    observed = key_counts.withColumn("pairs", col("lefts") * col("rights")).observe(
        observation, *metrics
    )
    # Only these top keys can exceed the target split size.
    top_keys = observed.orderBy(desc("pairs")).take(_target_split_count(left))
    if not top_keys:
        return None
    input_rows = observation.get["inputs"]
    output_rows = observation.get["pairs"]
    max_key_rows = top_keys[0]["pairs"]
    split_size = max(output_rows / _target_split_count(left), MIN_SPLIT_ROWS)
    # AQE sizes tasks by their input, so it underestimates the work when many keys fan out.
    if max_key_rows <= split_size and output_rows <= max(
        SPLITS_PER_TASK * input_rows, split_size
    ):
        return None

    left_splits, right_splits = {}, {}
    for key_hash, left_count, right_count, pair_count in top_keys:
        num_splits = pair_count / split_size
        left_splits[key_hash] = min(
            max(math.sqrt(num_splits * left_count / right_count), 1), num_splits
        )
        right_splits[key_hash] = num_splits / left_splits[key_hash]
    return {
        "_left_salt": _round_salt_counts(left_splits),
        "_right_salt": _round_salt_counts(right_splits),
    }


def _salt_count_for_key(key: str, salt_counts: SaltCounts) -> Column:
    count_expr = lit(1)
    for num_salts in set(salt_counts.values()):
        key_hashes = [
            key_hash for key_hash, count in salt_counts.items() if count == num_salts
        ]
        count_expr = when(xxhash64(key).isin(key_hashes), num_salts).otherwise(
            count_expr
        )
    return count_expr


def _explode_salts(key: str, salt_counts: SaltCounts) -> Column:
    return explode(sequence(lit(0), _salt_count_for_key(key, salt_counts) - 1))


def _stable_row_hash(df: DataFrame) -> Column:
    """Return a row hash that distributes rows uniformly and is deterministic across task retries.

    Doubles are cast to float and nested columns are excluded, as a recomputed sum may differ in its low-order bits.
    """
    scalar_cols = [
        (quoted_column(name), dtype) for name, dtype in df.dtypes if "<" not in dtype
    ]
    return xxhash64(
        *(
            column.cast("float") if dtype == "double" else column
            for column, dtype in scalar_cols
        )
    )


def _salt_and_repartition(
    df: DataFrame, key: str, salt_col: str, salt_grid: Mapping[str, SaltCounts]
) -> DataFrame:
    """Salt one side of a join in `salt_col`, replicate it for each of the other side's salts, and repartition.

    Rows are salted by position because they may all be identical. Sorting keeps positions stable across retries.
    """
    (other_salt_col,) = salt_grid.keys() - {salt_col}
    ordered = (
        df.sortWithinPartitions(_stable_row_hash(df)) if salt_grid[salt_col] else df
    )
    salted = ordered.withColumn(
        salt_col,
        pmod(
            F.hash(monotonically_increasing_id()),
            _salt_count_for_key(key, salt_grid[salt_col]),
        ),
    )
    replicated = salted.withColumn(
        other_salt_col, _explode_salts(key, salt_grid[other_salt_col])
    )
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), key, *salt_grid
    )
