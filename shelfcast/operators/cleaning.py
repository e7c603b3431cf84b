"""Typed views of the stored tables. Input columns may be raw strings or already typed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from shelfcast.functions.formulas import coalesce_zero
from shelfcast.functions.parsing import (
    MONEY_DECIMAL_TYPE,
    prevent_inlining,
    format_order_time,
    parse_order_time,
    to_money,
    to_number,
    nan_to_null,
)

COLUMN_RENAMES = {"quantity on hand": "on_hand"}


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Lowercase the column names, then apply any matching `renames`."""
    return df.toDF(*(renames.get(name.lower(), name.lower()) for name in df.columns))


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if not dfs:
        raise ValueError("There is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column has string type."""
    return isinstance(df.schema[name].dataType, StringType)


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Cast the column to `data_type`, or return a typed null column if it is missing from `df`."""
    return (
        (col(name) if name in df.columns else lit(None)).try_cast(data_type).alias(name)
    )


def to_double(df: DataFrame, name: str) -> Column:
    """Convert the column to double; missing, NaN and non-numeric values become null."""
    return (
        to_number(col(name))
        if is_string_column(df, name)
        else nan_to_null(col(name).cast("double"))
    )


def to_quantity(df: DataFrame, name: str) -> Column:
    """Convert the column to a quantity; missing, NaN and non-numeric values become 0."""
    return coalesce_zero(to_double(df, name))


def money(df: DataFrame, name: str) -> Column:
    """Convert the column to a decimal with cent precision; missing and non-numeric values become null."""
    return (
        to_money(col(name))
        if is_string_column(df, name)
        else col(name).try_cast(MONEY_DECIMAL_TYPE)
    )


def order_time(lines: DataFrame) -> Column:
    """Return `created_at` as a timestamp in the shop's local time, or null if it cannot be parsed."""
    created_at = col("created_at")
    return (
        parse_order_time(created_at)
        if is_string_column(lines, "created_at")
        else created_at.cast("timestamp_ntz")
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Cast the timestamp, quantity, price and total of every order line; unparseable values become null."""
    return lines.withColumns(
        {
            "created_at": order_time(lines),
            "quantity": to_double(lines, "quantity"),
            "price": money(lines, "price"),
            "total": money(lines, "total"),
        }
    )


def align_to_stored_schema(lines: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align typed order lines to the schema of an existing table, which may store raw strings."""
    if isinstance(stored_schema["created_at"].dataType, StringType):
        lines = lines.withColumn("created_at", format_order_time(col("created_at")))
    return lines.select(
        *(
            column_or_null(lines, field.name, field.dataType.simpleString())
            for field in stored_schema
        )
    )


def get_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the order lines with a valid timestamp, casting `created_at` and `quantity`."""
    dated_lines = lines.withColumn(
        "created_at", prevent_inlining(order_time(lines))
    ).filter(col("created_at").isNotNull())
    return dated_lines.withColumn("quantity", to_quantity(lines, "quantity"))


def get_product_sales(lines: DataFrame) -> DataFrame:
    """Return the order lines with a valid timestamp and a non-null `sku`, the input to all demand metrics."""
    return get_dated_lines(lines.filter(col("sku").isNotNull()))
