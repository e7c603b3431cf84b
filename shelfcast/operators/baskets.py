"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    least,
    size,
    when,
)

from shelfcast.operators.cleaning import to_double
from shelfcast.operators.joins import many_to_many_join
from shelfcast.session import checkpoint, shuffles_sized_for


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct (`order_id`, `sku`) pairs from order lines with a positive quantity."""
    return (
        lines.filter(to_double(lines, "quantity") > 0)
        .select("order_id", "sku")
        .dropna()
        .distinct()
    )


def _count_candidate_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Count co-occurrences per item pair, pruning pairs that cannot reach `min_baskets` even with their `unpaired` baskets."""
    sides = (items.toDF("order_id", f"sku_{side}", f"unpaired_{side}") for side in "ab")
    cooccurrences = many_to_many_join(*sides, "order_id", "inner").filter(
        col("sku_a") < col("sku_b")
    )
    upper_bound = count("*") + F.max(least("unpaired_a", "unpaired_b"))
    pairs = cooccurrences.groupBy("sku_a", "sku_b").agg(
        count("*").alias("count"), upper_bound.alias("at_most")
    )
    return pairs.filter(col("at_most") >= min_baskets).drop("at_most")


def bought_together(basket_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with support, confidence and lift.

    `basket_items` is the output of `get_basket_items`. Infrequent products are pruned before the self-join.
    The `min_baskets - 1` largest baskets are also excluded from it: every qualifying pair must occur in at
    least one other basket, so its occurrences in the largest ones can be added afterwards. The number of
    shuffle partitions for pair counting scales with the number of pairs.
    """
    basket_items = checkpoint(basket_items)
    basket_sizes = checkpoint(basket_items.groupBy("order_id").count())
    total_baskets = float(basket_sizes.count())
    in_largest = col("order_id").isin(
        [row[0] for row in basket_sizes.orderBy(desc("count")).take(min_baskets - 1)]
    )
    estimated_pairs = (
        basket_sizes.filter(~in_largest).agg(F.sum(F.pow("count", 2) / 2)).first()[0]
        or 0
    )
    products = basket_items.groupBy("sku").agg(
        count("*").alias("orders"),
        collect_list(when(in_largest, col("order_id"))).alias("largest"),
    )
    frequent_products = checkpoint(products.filter(col("orders") >= min_baskets))

    items = checkpoint(
        basket_items.filter(~in_largest)
        .join(frequent_products, "sku")
        .select("order_id", "sku", size("largest"))
    )
    with shuffles_sized_for(items.sparkSession, estimated_pairs):
        pairs = checkpoint(_count_candidate_pairs(items, min_baskets))
    for side in "ab":
        pairs = pairs.join(
            frequent_products.toDF(
                *(f"{name}_{side}" for name in frequent_products.columns)
            ),
            f"sku_{side}",
        )

    pair_count = col("count") + size(array_intersect("largest_a", "largest_b"))
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.filter(pair_count >= min_baskets).select(
        "sku_a",
        "sku_b",
        pair_count.alias("together"),
        orders_a,
        orders_b,
        (pair_count / total_baskets).alias("support"),
        (pair_count / orders_a).alias("confidence_ab"),
        (pair_count / orders_b).alias("confidence_ba"),
        (pair_count * total_baskets / (orders_a.cast("double") * orders_b)).alias(
            "lift"
        ),
    )
