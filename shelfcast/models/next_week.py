"""A global quantile model that forecasts each product's unit sales over the next seven calendar days.

A product's level is its weekly demand, smoothed over recent weeks. The model is a lookup table: for each
level band, the median and 0.9 quantile of the next week's demand relative to the level. Both quantiles are
exact and computed over all examples, so the model does not depend on sampling or row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    struct,
    when,
)

from shelfcast.functions.formulas import (
    to_decimal_units,
    clip_non_negative,
    coalesce_zero,
)
from shelfcast.operators.demand import latest_sale_date
from shelfcast.operators.ordering import with_running_total
from shelfcast.session import checkpoint

TEST_ORIGINS = 5
# Moving-average window sizes in weeks. The level is the mean of these moving averages.
LEVEL_WEEKS = (1, 2, 4, 8, 16)
BANDS_PER_DOUBLING = 2
# Products selling about 30 or more units a week share the top band.
MAX_BAND = 14
QUANTILES = {"predicted_7d": 0.5, "upper_7d": 0.9}


def weekly_examples(daily: DataFrame) -> DataFrame:
    """Return units sold in the week up to and the week after each weekly `origin`, per product since its first sale.

    Origins are counted back from the shop's last sale date, which has `age` 0 and a null `actual_7d`.
    """
    with_latest_date = daily.withColumn("today", latest_sale_date(daily))
    weekly_groups = with_latest_date.groupBy(
        "sku", "today", floor(datediff("today", "ds") / 7).cast("int").alias("age")
    )
    series = (
        weekly_groups.agg(F.sum("y").alias("units"))
        .groupBy("sku", "today")
        .agg(
            map_from_entries(collect_list(struct("age", "units"))).alias("weeks"),
            F.max("age").alias("oldest"),
        )
    )
    age = col("age")
    return series.withColumn("age", explode(sequence(lit(0), "oldest"))).select(
        "sku",
        date_sub("today", 7 * age).alias("origin"),
        age,
        coalesce_zero(col("weeks")[age]).alias("past_7d"),
        when(age > 0, coalesce_zero(col("weeks")[age - 1])).alias("actual_7d"),
    )


def forecast_next_week(daily: DataFrame) -> DataFrame:
    """Forecast `predicted_7d` and `upper_7d` for the latest origins, training on all earlier ones.

    For bands with no training examples, the forecast falls back to the level and the upper bound to 2 * (level + 1).
    """
    sku_window = Window.partitionBy("sku").orderBy("origin")
    moving_averages = (
        avg(to_decimal_units("past_7d")).over(sku_window.rowsBetween(1 - weeks, 0))
        for weeks in LEVEL_WEEKS
    )
    level, scale = col("level"), col("level") + 1
    band = least(floor(BANDS_PER_DOUBLING * log2(1 + 4 * level)), lit(MAX_BAND))
    smoothed = clip_non_negative(
        sum(mean.cast("double") for mean in moving_averages) / len(LEVEL_WEEKS)
    )
    examples = checkpoint(
        weekly_examples(daily).withColumn("level", smoothed).withColumn("band", band)
    )

    is_test = col("age") < TEST_ORIGINS
    # The model has one row per band, so it is small enough to broadcast.
    model = broadcast(
        _compute_band_quantiles(
            examples.filter(~is_test),
            to_decimal_units("actual_7d").cast("double") / scale,
        )
    )
    predicted, upper = (col(name) * scale for name in QUANTILES)
    return (
        examples.filter(is_test)
        .join(model, "band", "left")
        .select(
            "sku",
            "origin",
            "past_7d",
            "actual_7d",
            coalesce(predicted, level).alias("predicted_7d"),
            coalesce(upper, 2 * scale).alias("upper_7d"),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the MAE of the model and of a naive last-week baseline, and the upper bound's coverage."""
    actual = col("actual_7d")
    return forecast.agg(
        count(actual).alias("test_rows"),
        avg(F.abs(actual - col("predicted_7d"))).alias("mae"),
        avg(F.abs(actual - col("past_7d"))).alias("baseline_mae"),
        avg((col("upper_7d") >= actual).cast("int")).alias("upper_held"),
    )


def _compute_band_quantiles(examples: DataFrame, ratio: Column) -> DataFrame:
    histogram = examples.groupBy(
        "band", F.round(clip_non_negative(ratio), 2).alias("ratio")
    ).count()
    cumulative_counts = with_running_total(histogram, ["band"], ["ratio"], col("count"))

    def quantile(probability: float) -> Column:
        return F.max(
            when(col("preceding") < probability * col("overall"), col("ratio"))
        )

    return cumulative_counts.groupBy("band").agg(
        *(quantile(probability).alias(name) for name, probability in QUANTILES.items())
    )
