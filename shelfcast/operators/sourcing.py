"""Sourcing recommendations: supplier offers for trending products with a high margin."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nanvl,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.functions.formulas import coalesce_false, unit_margin
from shelfcast.operators.cleaning import to_double
from shelfcast.operators.joins import lookup_join, many_to_many_join
from shelfcast.operators.ordering import with_row_number, with_running_total
from shelfcast.policy import DEFAULT_POLICY, Policy


def _cast_trend_columns(trends: DataFrame) -> DataFrame:
    return trends.withColumns(
        {name: to_double(trends, name) for name in ("trendscore", "avg_market_price")}
    )


def cast_trends(trends: DataFrame) -> DataFrame:
    """Cast trend score and market price to double (null if unknown) and drop rows with a null SKU."""
    return (
        _cast_trend_columns(trends)
        .select("sku", "trendscore", "avg_market_price")
        .dropna(subset="sku")
    )


def _filter_popular_trends(trends: DataFrame, policy: Policy) -> DataFrame:
    has_sku_and_price = col("sku").isNotNull() & col("avg_market_price").isNotNull()
    return _cast_trend_columns(trends).filter(
        has_sku_and_price & (col("trendscore") >= policy.sourcing_trend)
    )


def _filter_priced_offers(offers: DataFrame) -> DataFrame:
    typed_offers = offers.withColumn("unitcost", to_double(offers, "unitcost"))
    return typed_offers.filter(col("sku").isNotNull() & col("unitcost").isNotNull())


def _get_lowest_costs(offers: DataFrame) -> DataFrame:
    return (
        _filter_priced_offers(offers)
        .groupBy("sku")
        .agg(F.min("unitcost").alias("unitcost"))
    )


def _potential_margin() -> Column:
    return unit_margin(col("avg_market_price"), col("unitcost"))


def filter_sourcing_candidates(
    df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add `potential_margin` from market price and unit cost, and keep rows above the margin threshold."""
    return df.withColumn("potential_margin", _potential_margin()).filter(
        col("potential_margin") > policy.sourcing_margin
    )


def join_trending_offers(
    trends: DataFrame, offers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Inner join popular trends to priced offers on SKU (many-to-many), keeping the columns of both."""
    return many_to_many_join(
        _filter_popular_trends(trends, policy),
        _filter_priced_offers(offers),
        "sku",
        "inner",
    )


def build_sourcing_report(
    trends: DataFrame, offers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return high-margin offers for trending products, unsorted and regardless of current stock."""
    return filter_sourcing_candidates(
        join_trending_offers(trends, offers, policy), policy
    )


def rank_sourcing(report: DataFrame) -> DataFrame:
    """Sort by margin, then trend score, descending. The partition ID spreads tied rows across tasks to reduce skew."""
    tie_breakers = ("sku", "supplier_name", spark_partition_id())
    return report.orderBy(desc("potential_margin"), desc("trendscore"), *tie_breakers)


def get_best_margins(
    trends: DataFrame, offers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the highest `potential_margin` per SKU in the sourcing report, avoiding the many-to-many join."""
    max_prices = (
        _filter_popular_trends(trends, policy)
        .groupBy("sku")
        .agg(F.max("avg_market_price").alias("avg_market_price"))
    )
    return filter_sourcing_candidates(
        max_prices.join(_get_lowest_costs(offers), "sku"), policy
    ).select("sku", "potential_margin")


def _cost_limit(price: Column, margin: float) -> Column:
    """Return the double nearest to the cost at which floating-point `price - cost` stops exceeding `margin`."""
    rounded_limit = price - margin
    effective_delta = rounded_limit - price
    rounding_error = (price - (rounded_limit - effective_delta)) - (
        effective_delta + margin
    )
    return nanvl(
        rounded_limit
        + (rounding_error - (math.nextafter(margin, math.inf) - margin) / 2),
        price,
    )


def count_sourcing_recommendations(
    trends: DataFrame, offers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the sourcing report's `recommendations` per SKU, avoiding the many-to-many join.

    Each trend row is converted to the cost limit its price allows and sorted together with the SKU's
    offer costs. It matches every offer that sorts before it, so a running count gives its matches.
    """
    offer_costs = _filter_priced_offers(offers).select(
        "sku", "unitcost", lit(0).alias("side")
    )
    cost_limits = (
        _filter_popular_trends(trends, policy)
        .withColumn(
            "unitcost", _cost_limit(col("avg_market_price"), policy.sourcing_margin)
        )
        .select(
            "sku",
            "unitcost",
            when(coalesce_false(_potential_margin() > policy.sourcing_margin), 1)
            .otherwise(-1)
            .alias("side"),
        )
    )
    is_offer = col("side") == 0
    cost_counts = (
        offer_costs.unionByName(cost_limits).groupBy("sku", "unitcost", "side").count()
    )
    running_counts = with_running_total(
        cost_counts,
        ["sku"],
        ["unitcost", "side"],
        when(is_offer, col("count")).otherwise(0),
    )
    matched_trends = running_counts.filter(~is_offer & (col("preceding") > 0))
    return matched_trends.groupBy("sku").agg(
        F.sum(col("preceding") * col("count")).alias("recommendations")
    )


def rank_new_products(
    trends: DataFrame,
    offers: DataFrame,
    stock: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the best sourcing recommendation for each unstocked SKU, with its overall rank as `place`.

    Selects the best trend row using the lowest cost, then the first supplier by name that gives that margin.
    """
    popular_trends = _filter_popular_trends(trends, policy).select(
        "sku", "trendscore", "avg_market_price"
    )
    best_trends = (
        filter_sourcing_candidates(
            lookup_join(popular_trends, _get_lowest_costs(offers), "sku", "inner"),
            policy,
        )
        .groupBy("sku")
        .agg(
            F.max(struct("potential_margin", "trendscore", "avg_market_price")).alias(
                "best"
            )
        )
        .select("sku", "best.*")
        .join(stock.select("sku").distinct(), "sku", "left_anti")
    )
    best_offers = (
        lookup_join(
            _filter_priced_offers(offers).select("sku", "supplier_name", "unitcost"),
            best_trends,
            "sku",
            "inner",
        )
        .filter(_potential_margin() == col("potential_margin"))
        .groupBy("sku", "potential_margin", "trendscore")
        .agg(F.min("supplier_name").alias("supplier_name"))
    )
    ranked = with_row_number(
        best_offers, [], [desc("potential_margin"), desc("trendscore"), "sku"]
    )
    return ranked.select(
        "sku", "place", "supplier_name", "potential_margin", "trendscore"
    )
