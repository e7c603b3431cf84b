"""Training data and inference features for the global model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfcast.functions.dates import calendar_features, next_n_dates
from shelfcast.functions.formulas import market_price, coalesce_zero
from shelfcast.operators.cleaning import get_product_sales
from shelfcast.operators.demand import latest_order_time, aggregate_sales_by_timestamp
from shelfcast.operators.joins import (
    find_heavy_keys,
    count_rows_by_key,
    many_to_many_join,
)
from shelfcast.operators.offers import get_cheapest_offers, cast_offers
from shelfcast.operators.ordering import with_series_neighbours, with_running_total
from shelfcast.operators.sourcing import cast_trends
from shelfcast.policy import DEFAULT_POLICY, Policy

PRODUCT_FEATURES = ("availablequantity", "trendscore", "avg_market_price")
DATE_FEATURES = ("day_of_week", "day_of_month")
GLOBAL_FEATURES = (*PRODUCT_FEATURES, *DATE_FEATURES)

COPIES_PER_RUN = 32


def fill_missing_market_data(
    df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fill missing trend scores with 0 and missing market prices with the marked-up unit cost."""
    price = market_price(col("avg_market_price"), col("unitcost"), policy.markup)
    return df.withColumns(
        {"trendscore": coalesce_zero("trendscore"), "avg_market_price": price}
    )


def build_product_info(
    offers: DataFrame, trends: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Left join offers to trends on SKU (many-to-many) and fill in missing market data."""
    joined = many_to_many_join(cast_offers(offers), cast_trends(trends), "sku", "left")
    return fill_missing_market_data(joined, policy).select(
        "sku",
        "supplier_name",
        "availablequantity",
        "unitcost",
        "trendscore",
        "avg_market_price",
    )


def _label_offsets(policy: Policy) -> range:
    """Return the row offsets of the label window, relative to the labelled row."""
    return range(policy.label_lead - policy.label_window + 1, policy.label_lead + 1)


def _build_sales_series(
    sales: DataFrame, policy: Policy, heavy_keys: Sequence[str] | None = None
) -> DataFrame:
    rows_before = max(-_label_offsets(policy).start, 0)
    rows_after = policy.label_lead
    return with_series_neighbours(
        aggregate_sales_by_timestamp(sales),
        "sku",
        "created_at",
        "quantity",
        rows_before,
        rows_after,
        heavy_keys,
    )


def _quantity_at_offset(offset: Column | int, policy: Policy) -> Column:
    return get("neighbours", offset + max(-_label_offsets(policy).start, 0))


def compute_rolling_target(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate sales by SKU and timestamp, adding `next_quantity` and its rolling sum as `target_sales`."""
    window_sum = sum(
        _quantity_at_offset(offset, policy) for offset in _label_offsets(policy)
    )
    return _build_sales_series(sales, policy).select(
        "sku",
        "created_at",
        "row_no",
        "quantity",
        _quantity_at_offset(policy.label_lead, policy).alias("next_quantity"),
        when(col("row_no") >= policy.label_window, window_sum).alias("target_sales"),
    )


def _number_attribute_copies(product_info: DataFrame) -> DataFrame:
    """Number each SKU's attribute rows from 1 to `copy_count`, packing duplicates into bounded `copies` arrays."""
    feature_counts = product_info.groupBy("sku", *PRODUCT_FEATURES).count()
    run_start = col("run_start")
    last_copy = col("preceding") + col("count")
    return (
        with_running_total(feature_counts, ["sku"], PRODUCT_FEATURES, col("count"))
        .withColumn(
            "run_start",
            explode(sequence(col("preceding") + 1, last_copy, lit(COPIES_PER_RUN))),
        )
        .withColumn(
            "copies",
            sequence(run_start, least(run_start + COPIES_PER_RUN - 1, last_copy)),
        )
        .select(
            "sku",
            *PRODUCT_FEATURES,
            run_start,
            "copies",
            col("overall").alias("copy_count"),
        )
    )


def build_training_table(
    lines: DataFrame,
    offers: DataFrame,
    trends: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join each sale to its SKU's `build_product_info` rows and label the result with a rolling sum.

    The exploded rows are never sorted or shuffled. With k copies of each sale, copy j of sale t is
    row (t - 1) * k + j, and the row at offset d belongs to sale t + floor((j - 1 + d) / k). Sales and
    copies can therefore be numbered separately, and the label read from the sale's `neighbours` array.
    """
    has_sku = col("sku").isNotNull()
    lines_per_sku = count_rows_by_key(lines.filter(has_sku), "sku")
    sales = _build_sales_series(
        get_product_sales(lines), policy, find_heavy_keys(lines_per_sku)
    )
    attribute_copies = _number_attribute_copies(
        build_product_info(offers.filter(has_sku), trends, policy)
    )
    joined = many_to_many_join(
        sales, attribute_copies, "sku", "left", left_keys=lines_per_sku
    )
    exploded = joined.withColumn("copy", explode_outer("copies"))

    copy_number = coalesce("copy", lit(1))
    copy_count = coalesce("copy_count", lit(1))
    target = sum(
        _quantity_at_offset(
            floor((copy_number - 1 + offset) / copy_count).cast("int"), policy
        )
        for offset in _label_offsets(policy)
    )
    labelled = exploded.select(
        "sku",
        ((col("row_no") - 1) * copy_count + copy_number).alias("row_no"),
        "created_at",
        coalesce_zero("availablequantity").alias("availablequantity"),
        coalesce_zero("trendscore").alias("trendscore"),
        "avg_market_price",
        *calendar_features(col("created_at"), DATE_FEATURES),
        target.alias("target_sales"),
    )
    return labelled.filter(
        (col("row_no") >= policy.label_window) & col("target_sales").isNotNull()
    )


def random_split(
    df: DataFrame, keys: Sequence[str], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Flag a random fraction of rows as `held_out`. The split is a deterministic hash of the seed and `keys`."""
    num_buckets = 1_000_000
    bucket = pmod(xxhash64(lit(policy.seed), *keys), lit(num_buckets))
    return df.withColumn("held_out", bucket < policy.holdout_share * num_buckets)


def build_future_features(
    lines: DataFrame,
    offers: DataFrame,
    trends: DataFrame,
    days: int = 7,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build features for the `days` days after the latest order, for every offered SKU, including unsold ones."""
    market_data = (
        cast_trends(trends)
        .groupBy("sku")
        .agg(
            F.max("trendscore").alias("trendscore"),
            F.max("avg_market_price").alias("avg_market_price"),
        )
    )
    return (
        fill_missing_market_data(
            get_cheapest_offers(offers).join(market_data, "sku", "left"), policy
        )
        .withColumn("today", latest_order_time(lines).cast("date"))
        .withColumn("forecast_date", explode(next_n_dates(col("today"), days)))
        .select(
            "sku",
            "forecast_date",
            *PRODUCT_FEATURES,
            *calendar_features(col("forecast_date"), DATE_FEATURES),
        )
    )
