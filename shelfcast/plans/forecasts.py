"""Jobs that produce and evaluate per-SKU forecasts from each SKU's sales history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import next_week, per_sku, smoothing
from shelfcast.operators import series
from shelfcast.plans.shop import ShopTables
from shelfcast.policy import DEFAULT_POLICY, Policy
from shelfcast.sources.stores import Location, open_store


def forecast_per_sku(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast the next 30 days with one boosted-tree model per SKU. Fails if no SKU has enough history."""
    return per_sku.forecast_per_sku(ShopTables(spark, data).daily, policy)


def recursive_forecast(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast each SKU's next 30 days recursively, feeding each prediction back as a lag feature."""
    return per_sku.recursive_forecast(ShopTables(spark, data).daily, policy)


def per_sku_holdout_scores(
    spark: SparkSession,
    data: Location,
    out: Location | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score every sale day with its SKU's model to assess forecast reliability.

    Overwrites `per_sku_scores` and `per_sku_errors`, which contains the holdout error per SKU and overall.
    """
    output_store = open_store(spark, out)
    scores = output_store.replace(
        "per_sku_scores", per_sku.holdout_scores(ShopTables(spark, data).daily, policy)
    )
    output_store.replace("per_sku_errors", per_sku.holdout_errors(scores))
    return scores


def baseline_backtest(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the holdout error of three naive forecasts per SKU, as baselines for trained models."""
    return series.baseline_backtest(ShopTables(spark, data).daily, policy)


def best_forecast_method(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select the best of each SKU's model and the naive baselines, using holdout days unseen by all methods."""
    daily = ShopTables(spark, data).daily
    scores = per_sku.holdout_scores(
        daily, policy, frozen_lags=True, training_days=False
    )
    return per_sku.against_baselines(scores, series.baseline_backtest(daily, policy))


def next_week_forecast(
    spark: SparkSession, data: Location, out: Location | None = None
) -> DataFrame:
    """Forecast each SKU's next seven days with an upper bound for stocking, backtested on the last four weeks.

    Overwrites `next_week_forecast` and `next_week_errors`, which contains the errors and upper-bound coverage.
    """
    output_store = open_store(spark, out)
    forecast = output_store.replace(
        "next_week_forecast",
        next_week.forecast_next_week(ShopTables(spark, data).daily),
    )
    output_store.replace("next_week_errors", next_week.evaluate_forecast(forecast))
    return forecast


def smoothed_demand(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast with exponential smoothing over calendar days, a lightweight alternative to the tree models."""
    return smoothing.forecast_exponential_smoothing(
        ShopTables(spark, data).daily, policy
    )


def intermittent_demand(
    spark: SparkSession, data: Location, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast slow sellers from demand sizes and the intervals between sales (Croston's method)."""
    return smoothing.forecast_croston(ShopTables(spark, data).daily, policy)


def seasonal_factors(spark: SparkSession, data: Location) -> DataFrame:
    """Estimate each SKU's base demand separately from shop-wide day effects such as weekends and promotions."""
    return smoothing.fit_seasonal_factors(ShopTables(spark, data).daily)
