"""Supplier offer operators: cheapest offer per product, supplier scorecards and price list diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from shelfcast.operators.cleaning import to_double, to_quantity
from shelfcast.operators.joins import lookup_join

OFFER_FIELDS = ("supplier_name", "unitcost", "availablequantity")


def cast_offers(offers: DataFrame) -> DataFrame:
    """Select SKU and supplier, and cast unit cost (null if unknown) and available quantity (0 if unknown)."""
    return offers.select(
        "sku",
        "supplier_name",
        to_double(offers, "unitcost").alias("unitcost"),
        to_quantity(offers, "availablequantity").alias("availablequantity"),
    )


def get_product_offers(offers: DataFrame) -> DataFrame:
    """Return typed offers with a non-null SKU."""
    return cast_offers(offers).filter(col("sku").isNotNull())


def get_deliverable_offers(offers: DataFrame) -> DataFrame:
    """Return offers that can be ordered, meaning they have a known cost and a positive available quantity."""
    return get_product_offers(offers).filter(
        col("unitcost").isNotNull() & (col("availablequantity") > 0)
    )


def best_offer_agg() -> Column:
    """Return an aggregate that selects the cheapest typed offer as a struct containing `OFFER_FIELDS`.

    Null costs sort last. Ties are broken by available quantity descending, then supplier name ascending.
    """
    is_unpriced = col("unitcost").isNull().alias("unpriced")
    negated_quantity = (lit(0.0) - col("availablequantity")).alias("scarcity")
    return F.min(
        struct(
            is_unpriced,
            "unitcost",
            negated_quantity,
            "supplier_name",
            "availablequantity",
        )
    )


def get_cheapest_offers(offers: DataFrame) -> DataFrame:
    """Return each product's cheapest offer, regardless of availability, and its number of `offers`.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    best = (
        get_product_offers(offers)
        .groupBy("sku")
        .agg(best_offer_agg().alias("best"), count("*").alias("offers"))
    )
    return best.select("sku", *(f"best.{field}" for field in OFFER_FIELDS), "offers")


def build_supplier_scorecard(offers: DataFrame) -> DataFrame:
    """Summarize each supplier's SKU count, availability, best-offer count and cost relative to the cheapest offer."""
    offers = get_product_offers(offers)
    offers_with_best = lookup_join(
        offers,
        offers.groupBy("sku").agg(best_offer_agg().alias("best")),
        "sku",
        "inner",
    )
    cost = col("unitcost")
    lowest_cost = col("best.unitcost")
    cost_ratio = when((cost > 0) & (lowest_cost > 0), cost / lowest_cost)
    is_best_supplier = col("supplier_name") == col("best.supplier_name")
    per_product = offers_with_best.groupBy("supplier_name", "sku").agg(
        count("*").alias("offers"),
        count_if(col("availablequantity") > 0).alias("in_stock"),
        bool_or(is_best_supplier).alias("wins"),
        bool_or(is_best_supplier & (col("best.availablequantity") <= 0)).alias(
            "empty_wins"
        ),
        F.sum(cost_ratio).alias("ratio_sum"),
        count(cost_ratio).alias("ratios"),
    )
    return per_product.groupBy("supplier_name").agg(
        F.sum("offers").alias("offers"),
        count("*").alias("skus"),
        F.sum("in_stock").alias("in_stock"),
        count_if("wins").alias("wins"),
        count_if("empty_wins").alias("empty_wins"),
        try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias("cost_index"),
    )


def diff_offers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the offers that were added, removed, repriced or changed in availability, by supplier and product."""
    combined = (
        get_product_offers(old)
        .withColumn("side", lit("old"))
        .unionByName(get_product_offers(new).withColumn("side", lit("new")))
    )

    def value_for_side(side: str, column: str) -> Column:
        return when(col("side") == side, col(column))

    pivoted = combined.groupBy("supplier_name", "sku").agg(
        *(
            F.min(value_for_side(side, "unitcost")).alias(f"{side}_cost")
            for side in ("old", "new")
        ),
        *(
            F.sum(value_for_side(side, "availablequantity")).alias(f"{side}_available")
            for side in ("old", "new")
        ),
    )
    change_type = (
        when(col("old_available").isNull(), "added")
        .when(col("new_available").isNull(), "removed")
        .when(~col("old_cost").eqNullSafe(col("new_cost")), "repriced")
        .when(col("old_available") != col("new_available"), "availability")
    )
    return pivoted.filter(change_type.isNotNull()).select(
        "supplier_name",
        "sku",
        change_type.alias("change"),
        "old_cost",
        "new_cost",
        "old_available",
        "new_available",
    )
