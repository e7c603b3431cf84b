"""Test that raw strings parse to typed values, or to null when invalid."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shelfcast import Policy
from shelfcast.functions import dates, parsing
from shelfcast.operators.cleaning import normalize_columns, union_sources


def parsed(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_to_number_parses_valid_input_or_returns_null(spark):
    valid = {" 3 ": 3, "7": 7, "+2": 2, ".9": 0.9, "4.": 4, "1e1": 10, "-2.5E-1": -0.25}
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "d",
        "1,200",
        "5d",
        "5f",
        "$9.99",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "3\n",
    ]
    assert parsed(
        spark, parsing.to_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_to_money_rounds_half_up_and_returns_null_on_overflow(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049999": "1",
        "1e2": "100",
        "0e99": "0",
        "1e-2147483647": "0",
    }
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    expected |= dict.fromkeys(["1e16", "9999999999999999.995", "12,50", "NaN", None])
    assert parsed(spark, parsing.to_money, expected) == expected


def test_parse_order_time_preserves_local_time(spark):
    expected = {
        "2024-01-01T23:30:00-05:00": dt.datetime(2024, 1, 1, 23, 30),
        "2023-03-12T02:30:00Z": dt.datetime(2023, 3, 12, 2, 30),
        "2024-02-29T00:00:59.9": dt.datetime(2024, 2, 29, 0, 0, 59),
    }
    invalid = [
        "2023-02-29T10:00:00",
        "2024-01-01 10:00:00",
        "2024-01-01",
        "2024-01-01T24:00:00",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert parsed(spark, parsing.parse_order_time, expected) == expected


def test_hour_start_does_not_shift_times_in_dst_gap(spark):
    hours = parsed(
        spark,
        lambda text: dates.hour_start(parsing.parse_order_time(text)),
        ["2023-03-12T02:30:00"],
    )
    assert list(hours.values()) == [dt.datetime(2023, 3, 12, 2)]


def test_fold_sku_normalizes_only_padding_leading_zeros_and_ascii_case(spark):
    expected = {
        "\u00a0 007a ": "7A",
        "0 7": " 7",
        "é-ß": "é-ß",
        "\t1": "\t1",
        "000": "",
    }
    assert parsed(spark, parsing.fold_sku, expected) == expected


def test_columns_are_normalized_and_unioned_by_name(spark):
    stock_df = normalize_columns(
        spark.createDataFrame([("A", "3")], ["SKU", "Quantity On Hand"])
    )
    union_df = union_sources(
        [stock_df, spark.createDataFrame([(0.5, "B")], ["trendscore", "sku"])]
    )
    assert union_df.columns == ["sku", "on_hand", "trendscore"]
    assert sorted(union_df.collect()) == [("A", "3", None), ("B", None, 0.5)]
    with pytest.raises(ValueError):
        union_sources([])


@pytest.mark.parametrize(
    "setting", [{"min_sale_days": 2}, {"holdout_share": 0.9}, {"horizon_days": 0}]
)
def test_policy_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Policy(**setting)
