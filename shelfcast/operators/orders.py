"""Order-level operators: load history, deduplication and reconciliation of totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_sum,
    when,
)

from shelfcast.functions.formulas import coalesce_false, coalesce_zero
from shelfcast.functions.parsing import MONEY_DECIMAL_TYPE, to_decimal
from shelfcast.operators.cleaning import typed_lines
from shelfcast.session import checkpoint


def with_load_history(lines: DataFrame) -> DataFrame:
    """Add the order's `first_load`, `last_load` and number of `loads` to each line.

    The lookup side contains only reloaded orders, which keeps it small. It is checkpointed so that
    adaptive query execution can split a skewed order without a separate pass to count the lines.
    """
    reloaded_orders = (
        lines.select("order_id", "loaded_at")
        .filter(col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
            count("*").alias("loads"),
        )
        .filter(col("loads") > 1)
    )
    return lines.join(checkpoint(reloaded_orders), "order_id", "left").withColumns(
        {
            "first_load": coalesce("first_load", "loaded_at"),
            "last_load": coalesce("last_load", "loaded_at"),
            "loads": coalesce("loads", lit(1)),
        }
    )


def filter_latest_loads(lines: DataFrame) -> DataFrame:
    """Keep only the lines from each order's latest load.

    Duplicate lines within that load are preserved because an order may list the same item twice.
    """
    lines = lines.drop("loads")
    return (
        with_load_history(lines)
        .filter(col("loaded_at") == col("last_load"))
        .select(*lines.columns, "loads")
    )


def get_latest_versions(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `page_id` and `columns` from each order's most recently fetched version, and its number of `versions`.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    version = struct("fetched_at", "page_id", "order_pos", *columns)
    latest = (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(version).alias("newest"), count("*").alias("versions"))
    )
    return latest.select(
        "order_id", *(f"newest.{name}" for name in ("page_id", *columns)), "versions"
    )


def reconcile_totals(lines: DataFrame) -> DataFrame:
    """Compare the sum of line amounts with the stated total per order and load. Amounts that overflow are null."""
    typed = typed_lines(
        lines.withColumn(
            "units", to_decimal(col("quantity").cast("string"), "decimal(36,18)")
        )
    )
    # Spark would round a decimal product this wide, so multiply the integer and fractional parts separately.
    integer_part = floor("units")
    fractional_part = (col("units") - integer_part).cast("decimal(18,18)")
    price = col("price")
    orders = (
        typed.filter(col("order_id").isNotNull())
        .groupBy("order_id", "loaded_at")
        .agg(
            count("*").alias("lines"),
            count_if(col("quantity").isNull() | price.isNull()).alias("unpriced_lines"),
            try_sum(coalesce_zero(integer_part * price))
            .try_cast("decimal(37,20)")
            .alias("whole_amount"),
            try_sum(coalesce_zero(fractional_part * price))
            .try_cast("decimal(37,20)")
            .alias("fraction_amount"),
            bool_or(
                col("quantity").isNotNull()
                & integer_part.isNull()
                & coalesce_false(price != 0)
            ).alias("overflows"),
            F.max("total").alias("total"),
        )
    )
    amount = when(
        ~col("overflows"), col("whole_amount") + col("fraction_amount")
    ).try_cast(MONEY_DECIMAL_TYPE)
    return orders.select(
        "order_id",
        "loaded_at",
        "lines",
        "unpriced_lines",
        amount.alias("line_amount"),
        "total",
        (col("total") - amount).try_cast(MONEY_DECIMAL_TYPE).alias("difference"),
    )
