"""Test that the CLI dispatches jobs and applies policy overrides."""

import inspect

import pytest

from shelfcast import Warehouse, cli
from tests.support import SQL, assert_matches_sql, write_input_tables


def test_writes_result_to_table_named_after_job(spark, small_shop, tmp_path):
    cli.main(["daily_sales", "--data", small_shop, "--out", str(tmp_path)])
    assert_matches_sql(
        Warehouse(spark, tmp_path).read("daily_sales"), small_shop, SQL["daily_sales"]
    )


@pytest.mark.parametrize(
    ("flags", "flagged"), [([], 0), (["--set", "coverage_days=21"], 1)]
)
def test_policy_settings_are_applied(spark, tmp_path, flags, flagged):
    data_dir = write_input_tables(
        tmp_path, order_lines=[{}], my_stock=[{"on_hand": "20"}]
    )
    cli.main(["restock_report", "--data", data_dir, "--out", data_dir, *flags])
    assert Warehouse(spark, data_dir).read("restock_recommendations").count() == flagged


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["restock_report", "--data", "in", "--out", "out", "--set", "colour=1"]
        )
    assert "colour is not a policy setting" in capsys.readouterr().err
