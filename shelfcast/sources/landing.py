"""Batch and streaming reads of whole files from landing directories.

Spark's file sources skip empty files and names that start with `_` or `.`. Upstream producers are
unaware of this, so those files are listed through the file system API and added to the result.
"""

import re
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from shelfcast.sources import files

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_rate_limited_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Build a stream reader that processes up to `max_files` files per trigger, regardless of file age."""
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


class StreamInput:
    """Manages a stream's rate limit and a staging table in `staging_dir` for the files that Spark skips."""

    def __init__(self, spark: SparkSession, staging_dir: str, max_files: int) -> None:
        self._spark = spark
        self._folder = staging_dir
        self._max_files = max_files
        self._find: Callable[[], DataFrame] | None = None

    def reader(self) -> DataStreamReader:
        """Return a new reader with this stream's rate limit."""
        return build_rate_limited_reader(self._spark, self._max_files)

    def follow(self, list_files_fn: Callable[[], DataFrame]) -> DataFrame:
        """Stream the files listed by `list_files_fn`, with their contents. Files are listed now and on `refresh`."""
        self._find = list_files_fn
        files.make_folder(self._spark, self._folder)
        self.refresh()
        return self.reader().schema(BINARY_FILE_SCHEMA).parquet(self._folder)

    def refresh(self) -> None:
        """Append newly discovered files to the staging table."""
        if self._find is not None:
            new_files_df = self._find().join(
                self._spark.read.schema(BINARY_FILE_SCHEMA).parquet(self._folder),
                "path",
                "left_anti",
            )
            if not new_files_df.isEmpty():
                _read_file_contents(new_files_df).write.parquet(
                    self._folder, mode="append"
                )


def read_whole_files(
    spark: SparkSession,
    dir_glob: str,
    pattern: str = "*",
    stream: StreamInput | None = None,
) -> DataFrame:
    """Read the `path`, `landed_at` and `body` of each matching file under `dir_glob`, streaming if `stream` is set."""

    def load_binary_files(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.load(
            dir_glob,
            "binaryFile",
            BINARY_FILE_SCHEMA,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )

    def list_skipped_files() -> DataFrame:
        rows = [
            (status.getPath().toString(), status.getModificationTime(), status.getLen())
            for segments, status in files.walk_files(spark, dir_glob)
            if fnmatchcase(segments[-1], pattern)
            and (any(segment[0] in "_." for segment in segments) or not status.getLen())
        ]
        skipped_df = spark.createDataFrame(
            rows, "path string, modified bigint, length bigint"
        ).filter(lit(bool(rows)))
        return skipped_df.selectExpr(
            "path", "timestamp_millis(modified) AS modificationTime", "length"
        )

    if stream is None:
        files_df = load_binary_files(spark.read).union(
            _read_file_contents(list_skipped_files())
        )
    else:
        files_df = load_binary_files(stream.reader()).union(
            stream.follow(list_skipped_files)
        )
    return files_df.selectExpr(
        "path",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
        "string(content) AS body",
    )


def _read_file_contents(files_df: DataFrame) -> DataFrame:
    """Read the contents of the listed files on the executors using PyArrow file systems."""

    def read_bytes(path: str, length: int) -> bytes:
        if not length:
            return b""
        filesystem, fs_path = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", path), safe=":/@")
        )
        with filesystem.open_input_file(fs_path) as file:
            return file.read()

    def add_content_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, file_info in enumerate(
                zip(batch["path"].to_pylist(), batch["length"].to_pylist())
            ):
                yield batch.slice(row_index, 1).append_column(
                    "content", [read_bytes(*file_info)]
                )

    return files_df.mapInArrow(add_content_column, BINARY_FILE_SCHEMA)
