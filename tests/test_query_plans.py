"""Test physical plan properties that cannot be verified from results on small inputs."""

import re
from unittest.mock import Mock

import pytest

from shelfcast import session
from shelfcast.jobs import JOBS
from tests.support import get_executed_plan, append_rows, write_input_tables

HISTORY_LINES = 20_000


def get_job_plan(spark, job_name, data_dir):
    return get_executed_plan(JOBS[job_name](spark, data_dir)).split(
        "\n+- == Initial Plan =="
    )[0]


@pytest.fixture(scope="module")
def long_history(tmp_path_factory):
    """Write many orders for one SKU with few distinct timestamps, so order lines dominate all other row counts."""
    lines = [
        {"order_id": n, "created_at": f"2023-0{n % 9 + 1}-01T12:00:00Z"}
        for n in range(HISTORY_LINES)
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("long"),
        order_lines=lines,
        supplier_master=[{}],
        my_stock=[{}],
    )
    append_rows(data_dir, "order_lines", [{}])
    append_rows(data_dir, "order_pages", [{"body": '{"orders":[{"id":5}]}'}])
    return data_dir


def test_velocity_date_filter_is_pushed_down(spark, small_shop):
    plan = get_job_plan(spark, "sales_velocity", small_shop)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", plan)


def test_top_sellers_apply_window_group_limit_before_shuffle(spark, small_shop):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_job_plan(spark, "top_sellers_by_month", small_shop),
    )


def test_order_times_are_parsed_once(spark, small_shop):
    assert get_job_plan(spark, "daily_sales", small_shop).count("timestamp_ntz") == 1


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_dir = session.get_shared_folder(spark)
    assert shared_dir == spark.conf.get(session.CHECKPOINT_SETTING, shared_dir)
    assert (
        shared_dir in session.new_scratch_path(spark)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )
    assert (
        "ReliableCheckpointRDD"
        in session.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(mock_spark)
