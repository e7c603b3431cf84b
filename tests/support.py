"""Helpers to build input tables and to compare results."""

import datetime as dt
import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast import Policy, definitions

SQL = definitions.load_sql_statements()

# Small models for tests that do not check model accuracy.
FAST_POLICY = Policy(global_trees=2, global_depth=2, sku_trees=5)

TEXT, TIME = pa.string(), pa.timestamp("us")
LOADED_AT = dt.datetime(2024, 3, 1, 2)

# Data type and default value of each column, by table.
TABLE_SPECS = {
    "order_lines": {
        "order_id": (pa.int64(), 1),
        "created_at": (TEXT, "2024-01-01T12:00:00-05:00"),
        "customer_name": (TEXT, ""),
        "product": (TEXT, None),
        "sku": (TEXT, "A"),
        "quantity": (TEXT, "1"),
        "price": (TEXT, "10.00"),
        "total": (TEXT, "10.00"),
        "loaded_at": (TIME, LOADED_AT),
    },
    "order_pages": {
        "page_id": (pa.int64(), 1),
        "fetch_id": (pa.int64(), 1),
        "page_no": (pa.int32(), 1),
        "fetched_at": (TIME, LOADED_AT),
        "status_code": (pa.int32(), 200),
        "body": (TEXT, None),
    },
    "list_files": {
        "file_path": (TEXT, None),
        "modified_at": (TIME, LOADED_AT),
        "body": (TEXT, ""),
    },
    "supplier_master": {
        "sku": (TEXT, "A"),
        "product_name": (TEXT, None),
        "availablequantity": (TEXT, "10"),
        "unitcost": (pa.float64(), 10.0),
        "notes": (TEXT, None),
        "supplier_name": (TEXT, "north"),
        "source": (TEXT, "supplier"),
    },
    "my_stock": {
        "sku": (TEXT, "A"),
        "on_hand": (TEXT, "0"),
        "available_stock": (pa.float64(), None),
        "stock_source": (TEXT, "depot"),
        "source": (TEXT, "my_stock"),
    },
    "trend_data": {
        "sku": (TEXT, "A"),
        "trendscore": (pa.float64(), None),
        "avg_market_price": (pa.float64(), None),
        "trend_source": (TEXT, "watch"),
        "source": (TEXT, "trend_data"),
    },
}


def append_rows(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append `rows` to an input table as a new Parquet part file."""
    columns = TABLE_SPECS[table]
    defaults = {name: default for name, (_, default) in columns.items()}
    schema = pa.schema({name: data_type for name, (data_type, _) in columns.items()})
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist([{**defaults, **row} for row in rows], schema), part_path
    )


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return their directory. Tables that are not provided are written empty."""
    for table in TABLE_SPECS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SPECS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to tuples, sorted so that floating-point rounding errors do not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, "" if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""

    def values_match(got: object, wanted: object) -> bool:
        if isinstance(got, float) and isinstance(wanted, float):
            return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        return got == wanted

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of the SQL statement."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} instead of {expected.schema.types}"
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the physical plan that actually ran."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the enclosed jobs: rows `read` from files and checkpoints, and rows `shuffled`.

    `per_task` is the average number of shuffle records read per task, in the stage where that average is highest.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_latest_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_latest_stages()), -1)
    yield metrics
    for stage in itertools.takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_latest_stages()
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics["per_task"] = max(
            metrics["per_task"], stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    owner: type, method: str, wanted: Callable[..., bool], after: bool = False
) -> Iterator[None]:
    """Inject a crash into `method` and assert that the enclosed job fails with it.

    The crash is raised before a call whose positional arguments satisfy `wanted`, or after it if `after` is set.
    """
    original = getattr(owner, method)

    def crash_on_match(self, *args, **kwargs):
        if not wanted(*args):
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, crash_on_match)
        yield
