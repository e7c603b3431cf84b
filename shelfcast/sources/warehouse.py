"""Parquet table storage under a root directory."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.sources import files

LOAD_COLUMN = "load"


def _build_writer(
    df: DataFrame, mode: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a Parquet writer that rebalances partitioned output into evenly sized files despite data skew."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    return (
        df.write.format("parquet")
        .mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


class Warehouse:
    """Tables stored at `<root>/<name>.parquet`, each as a single file or a directory.

    `views` maps table names to DataFrames that override those tables on read, such as cleaned order lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self._views = dict(views or {})

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root. Use `table_path` for tables."""
        return files.join(self.root, *parts)

    def table_path(self, name: str) -> str:
        """Return the storage path of table `name`."""
        return self.path(f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return name in self._views or files.exists(self.spark, self.table_path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table or view. Projections and filters on the result are pushed down to the scan."""
        return self._views[name] if name in self._views else self._stored(name, schema)

    def read_stream(
        self, reader: DataStreamReader, name: str, schema: str
    ) -> DataFrame:
        """Read the table as a file stream."""
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.schema(schema).parquet(
            self.path(f"{name}.{{parquet}}"), recursiveFileLookup=True
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's data and schema, then read it back."""
        _build_writer(df, "overwrite", partition_by).save(self.table_path(name))
        return self._stored(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if it does not exist, then read it back."""
        if self.has(name) and LOAD_COLUMN in self.read(name).columns:
            self.append_once(name, df.drop(LOAD_COLUMN), uuid.uuid4().hex)
        else:
            _build_writer(df, "append").save(self.table_path(name))
        return self._stored(name, df.schema)

    def append_once(
        self,
        name: str,
        df: DataFrame,
        load_id: int | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write rows to the partition for `load_id`, overwriting it if it exists so that retries are idempotent."""
        _build_writer(df, "overwrite", partition_by).save(
            files.join(self.table_path(name), f"{LOAD_COLUMN}={load_id}")
        )

    def has_load(self, name: str, load_id: int | str) -> bool:
        """Return whether the partition for `load_id` was fully written, based on its `_SUCCESS` marker."""
        return files.exists(
            self.spark,
            files.join(self.table_path(name), f"{LOAD_COLUMN}={load_id}", "_SUCCESS"),
        )

    def _stored(self, name: str, schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(name))
