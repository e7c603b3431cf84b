"""Crash-safe merge-on-read Parquet tables whose update and lookup costs scale with the data accessed."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.operators.joins import build_key_filter, lookup_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources import files
from shelfcast.sources.files import Ledger
from shelfcast.sources.warehouse import Warehouse

SNAPSHOT, CHANGES = "snapshot", "changes"

# The segments (snapshot or changes directories) holding each bucket's rows, indexed by bucket.
Layout = list[list[str]]


class BatchTable:
    """A table of numbered, appended batches that are combined on read by `merge_fn`, such as a sum aggregation.

    Each batch is written to its own segment directory and becomes visible once it is in the commit log, so an
    interrupted write can safely be retried. Rows are hash-partitioned into buckets by the first column of `keys`
    and sorted by all key columns. Once a bucket accumulates `max_changes` change segments, it is compacted into
    one snapshot and its older segments are no longer read. The bucket count is fixed at the shuffle partition
    count of the session that creates the table. Concurrent writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_changes: int = 16,
    ) -> None:
        self.name = name
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._ledger = Ledger(warehouse.spark, warehouse.path(name, "_applied"))
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._fold = merge_fn
        self._max_changes = max_changes

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        return self._latest()[0]

    def add(self, batch_id: int, df: DataFrame) -> bool:
        """Commit `df` as a batch. Skip it and return False if `batch_id` does not exceed the last committed ID."""
        last_batch_id, layout = self._latest()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return False
        segment = f"{SNAPSHOT if last_batch_id is None else CHANGES}_{batch_id}"
        snapshot = f"{SNAPSHOT}_{batch_id}"
        for bucket in self._write(segment, df, layout):
            layout[bucket].append(segment)
        if buckets_to_compact := {
            bucket
            for bucket, segments in enumerate(layout)
            if len(segments) > self._max_changes
        }:
            non_empty_buckets = self._write(
                snapshot, self._folded(layout, buckets_to_compact), layout
            )
            for bucket in buckets_to_compact:
                layout[bucket] = [snapshot] if bucket in non_empty_buckets else []
        self._ledger.record(segment, note=json.dumps(layout))
        return True

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `keys_df`, which must include the first key column.

        With `keys_df`, only matching buckets are scanned and only matching rows are shuffled.
        """
        _, layout = self._latest()
        if keys_df is None or not any(layout):
            return self._folded(layout, range(len(layout)))
        keys_df = build_key_filter(keys_df)
        return self._folded(
            layout,
            [
                row[0]
                for row in keys_df.select(self._bucket(layout)).distinct().collect()
            ],
            keys_df,
        )

    def _latest(self) -> tuple[int | None, Layout]:
        commits = {int(name.partition("_")[2]): name for name in self._ledger.entries()}
        if not commits:
            return None, [[] for _ in range(get_shuffle_partitions(self._spark))]
        return max(commits), json.loads(self._ledger.note(commits[max(commits)]))

    def _bucket(self, layout: Layout) -> Column:
        key_field = self._schema[self._keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(len(layout))
        )

    def _folded(
        self, layout: Layout, buckets: Collection[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return self._fold(self._stored(layout, buckets, keys_df))

    def _stored(
        self, layout: Layout, buckets: Collection[int], keys_df: DataFrame | None
    ) -> DataFrame:
        paths = [
            self._warehouse.path(self.name, segment, f"bucket={bucket}")
            for bucket in buckets
            for segment in layout[bucket]
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return (
            df
            if keys_df is None
            else df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        )

    def _write(self, segment: str, df: DataFrame, layout: Layout) -> set[int]:
        """Write a segment and return the IDs of its non-empty buckets."""
        path = self._warehouse.path(self.name, segment)
        bucketed_df = (
            df.to(self._schema)
            .withColumn("bucket", self._bucket(layout))
            .hint("rebalance", "bucket")
        )
        writer = bucketed_df.sortWithinPartitions("bucket", *self._keys).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, mode="overwrite", partitionBy="bucket")
        return {
            int(name.partition("=")[2])
            for name in files.list_folder(self._spark, path)
            if "=" in name
        }


class KeyedTable(BatchTable):
    """A `BatchTable` with upsert semantics: each batch replaces all rows for the keys it contains.

    Pass `keys` as a list for a unique key, or as a single column name to allow multiple rows per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: str | list[str],
        max_changes: int = 16,
    ) -> None:
        self._is_unique = isinstance(keys, list)
        versioned_schema = f"{schema}, _cleared boolean, _batch bigint"
        super().__init__(
            warehouse,
            name,
            versioned_schema,
            keys if self._is_unique else [keys],
            max_changes=max_changes,
        )

    def apply(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> bool:
        """Upsert `df` and delete keys that appear only in `cleared`. Return False if the batch is skipped."""
        df = df.select(self._schema.names[:-2]).withColumn("_cleared", lit(False))
        if cleared is not None:
            tombstones_df = cleared.select(self._keys).withColumn("_cleared", lit(True))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.add(batch_id, df.withColumn("_batch", lit(batch_id).cast("bigint")))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows without metadata columns, optionally filtered as in `BatchTable.read`."""
        return super().read(keys_df).select(self._schema.names[:-2])

    def written_keys(self) -> DataFrame:
        """Return all current keys, possibly with duplicates and deleted keys. Unlike `read`, this needs no shuffle."""
        _, layout = self._latest()
        return self._stored(layout, range(len(layout)), None).select(self._keys)

    def _folded(
        self, layout: Layout, buckets: Collection[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge each bucket's segments. The first holds most rows, so it is only anti-joined with the changed keys."""
        if keys_df is not None and self._is_unique:
            return self._newest(self._stored(layout, buckets, keys_df)).filter(
                ~col("_cleared")
            )
        df = self._stored([segments[:1] for segments in layout], buckets, keys_df)
        if any(layout[bucket][1:] for bucket in buckets):
            changes_df = self._stored(
                [segments[1:] for segments in layout], buckets, keys_df
            )
            unchanged_df = df.join(
                build_key_filter(changes_df.select(self._keys)), self._keys, "left_anti"
            )
            needs_dedup = any(layout[bucket][2:] for bucket in buckets)
            df = unchanged_df.unionByName(
                self._newest(changes_df) if needs_dedup else changes_df
            )
        return df.filter(~col("_cleared"))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows from the latest batch for each key."""
        if not self._is_unique:
            latest_batch_df = changes_df.groupBy(self._keys).agg(
                F.max("_batch").alias("_latest")
            )
            return (
                lookup_join(changes_df, latest_batch_df, *self._keys)
                .filter("_batch = coalesce(_latest, _batch)")
                .drop("_latest")
            )
        # Within a batch, an upsert takes precedence over a tombstone for the same key.
        precedence = 2 * col("_batch") - col("_cleared").cast("int")
        value_cols = [name for name in changes_df.columns if name not in self._keys]
        return changes_df.groupBy(self._keys).agg(
            *(max_by(name, precedence).alias(name) for name in value_cols)
        )
