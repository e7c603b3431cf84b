"""Test JDBC reads and writes against an embedded Derby database."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from shelfcast import Database
from tests.support import to_sorted_rows


def create_embedded_database(spark, **options):
    return Database(
        spark,
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true",
        connections=3,
        **options,
    )


def test_append_after_replace_returns_all_rows(spark):
    database = create_embedded_database(spark)
    assert not database.has("numbers")
    database.replace("numbers", spark.range(3))
    assert to_sorted_rows(database.append("numbers", spark.range(3, 5))) == [
        (number,) for number in range(5)
    ]


def test_appended_and_external_tables_use_partitioned_reads(spark):
    database = create_embedded_database(spark)
    database._write("foreign", spark.range(300), "append")
    database.append("ours", spark.range(150).selectExpr("string(id) AS id"))
    database.append("ours", spark.range(150, 300).selectExpr("string(id) AS id"))
    for name in ("foreign", "ours"):
        partition_sizes = [
            row["count"]
            for row in database.read(name)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 300 and max(partition_sizes) < 150


def test_connection_error_is_not_treated_as_missing_table(spark):
    with pytest.raises((Py4JJavaError, PySparkException)):
        Database(spark, "jdbc:derby:memory:never_created").has("numbers")


def test_repr_omits_url_and_password(spark):
    # The URL and password are dummy values.
    database_repr = repr(
        Database(
            spark, "jdbc:postgresql://example.invalid/shop", {"password": "made-up"}
        )
    )
    assert "example.invalid" not in database_repr and "made-up" not in database_repr
