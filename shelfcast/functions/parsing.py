"""Parse loosely formatted strings from shops and suppliers into typed columns.

Malformed input yields null instead of raising. No function depends on the session time zone.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    explode,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    substring,
    translate,
    trim,
    when,
)

MONEY_DECIMAL_TYPE = "decimal(18,2)"

# Spark's built-in casts are too lenient: they parse "5d" as 5, "NaN" as a number and "2024" as a timestamp.
NUMERIC_PATTERN = r"^ *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
ORDER_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"

# A space and a no-break space.
SKU_PADDING = " \u00a0"


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name. Names from source file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of re-evaluating it."""
    return explode(array(expr))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(value, lit(None).cast("double"))


def to_number(text: Column) -> Column:
    """Parse `text` as a double, returning null unless it is a finite decimal number."""
    value = text.try_cast("double")
    # Fast path: most quantities are a single digit, which is safe to cast without the regex check.
    return when(
        (octet_length(text) == 1)
        | (text.rlike(NUMERIC_PATTERN) & (F.abs(value) < float("inf"))),
        value,
    )


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse `text` as `decimal_type`, rounding half up. Return null for non-numeric input or on overflow."""
    # The decimal cast overflows on exponents such as "0e99" and "1e-2000000000", which should both parse as 0.
    rounds_to_zero = (text.contains("e") | text.contains("E")) & (
        F.abs(text.try_cast("double")) < 1e-40
    )
    return when(
        text.rlike(NUMERIC_PATTERN), when(rounds_to_zero, "0").otherwise(text)
    ).try_cast(decimal_type)


def to_money(text: Column) -> Column:
    """Parse a monetary amount to two decimal places."""
    return to_decimal(text, MONEY_DECIMAL_TYPE)


def parse_order_time(text: Column) -> Column:
    """Parse an order timestamp as the shop's local time. The UTC offset is ignored to preserve the local date."""
    return when(
        text.rlike(ORDER_TIME_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def format_order_time(timestamp: Column) -> Column:
    """Format `timestamp` as the ISO 8601 string that `parse_order_time` accepts."""
    return translate(timestamp.cast("string"), " ", "T")


def customer_name(customer: Column) -> Column:
    """Return the full name from a customer struct, or an empty string for guests."""
    return trim(concat_ws(" ", customer["first_name"], customer["last_name"]))


def fold_sku(sku: Column) -> Column:
    """Normalise a SKU so that it matches despite spreadsheet changes to padding, leading zeros and case."""
    stripped = regexp_replace(btrim(sku, lit(SKU_PADDING)), "^0+", "")
    return translate(stripped, string.ascii_lowercase, string.ascii_uppercase)
