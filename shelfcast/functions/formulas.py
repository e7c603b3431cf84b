"""Column expressions for replenishment and purchasing calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, try_divide, when

from shelfcast.functions.parsing import nan_to_null

UNITS_DECIMAL_TYPE = "decimal(38,12)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def coalesce_false(condition: Column) -> Column:
    """Treat a null `condition` as false."""
    return coalesce(condition, lit(False))


def clip_non_negative(units: Column | str) -> Column:
    """Replace negative and null `units` with 0."""
    return greatest(units, lit(0.0))


def to_decimal_units(units: Column | str) -> Column:
    """Clamp `units` to [-1e15, 1e15] and cast to 12 decimal places, so sums are exact and order-independent."""
    return least(greatest(units, lit(-1e15)), lit(1e15)).cast(UNITS_DECIMAL_TYPE)


def days_coverage(stock: Column, daily_rate: Column, fallback_rate: float) -> Column:
    """Return the days of stock coverage, using `fallback_rate` when `daily_rate` is exactly 0."""
    return stock / when(daily_rate == 0, fallback_rate).otherwise(daily_rate)


def market_price(price: Column, cost: Column, markup: float) -> Column:
    """Return the observed market price, falling back to `cost * markup` when it is null."""
    return coalesce(price, cost * markup)


def unit_margin(price: Column, cost: Column) -> Column:
    """Return the margin per unit: price minus cost."""
    return nan_to_null(price - cost)


def margin_ratio(margin: Column, price: Column) -> Column:
    """Return the margin as a fraction of the price, or null if the price is 0."""
    return nan_to_null(try_divide(margin, price))


def safety_stock(units_per_day: Column, days: int) -> Column:
    """Return the buffer stock to hold in addition to the forecast demand."""
    return units_per_day * days


def buy_quantity(
    forecast: Column, safety_units: Column, on_hand: Column, supplier_stock: Column
) -> Column:
    """Return the order quantity in whole units, rounded half to even, or 0 if the supplier is out of stock."""
    return when(
        supplier_stock > 0, rint(clip_non_negative(forecast + safety_units - on_hand))
    ).otherwise(0.0)


def recommendation_reason(is_fast_seller: Column, is_high_margin: Column) -> Column:
    """Return the reason label shown to buyers for a purchase recommendation."""
    return (
        when(is_fast_seller & is_high_margin, "FAST & HIGH_MARGIN")
        .when(is_fast_seller, "FAST_SELLER")
        .when(is_high_margin, "HIGH_MARGIN")
        .otherwise("OTHER")
    )
