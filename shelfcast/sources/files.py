"""Path utilities and marker files built on Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, matching the file paths that Spark reports."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the direct children of `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory at `path` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under `parent` and delete it on exit."""
    temp_dir = join(parent, f"shelfcast-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def walk_files(
    spark: SparkSession, dir_glob: str
) -> Iterator[tuple[list[str], object]]:
    """Recursively yield (relative path segments, Hadoop FileStatus) for each file under `dir_glob`."""
    fs, glob_path = _resolve_hadoop_path(spark, dir_glob)
    stack = [([], status) for status in fs.globStatus(glob_path) or []]
    while stack:
        segments, status = stack.pop()
        if status.isDirectory():
            stack += [
                ([*segments, child.getPath().getName()], child)
                for child in fs.listStatus(status.getPath())
            ]
        else:
            yield segments, status


class Ledger:
    """Tracks completed steps with marker files so that a restarted job can skip them."""

    def __init__(self, spark: SparkSession, marker_dir: str) -> None:
        self._spark = spark
        self._folder = marker_dir

    def entries(self) -> set[str]:
        """Return the names of all completed steps."""
        return {
            name
            for name in list_folder(self._spark, self._folder)
            if not name.startswith(".")
        }

    def record(self, name: str, note: str = "") -> None:
        """Mark step `name` as complete, storing `note` in its marker. Call only after the step's last write."""
        fs, temp_path = _resolve_hadoop_path(
            self._spark, join(self._folder, f".{name}")
        )
        with closing(fs.create(temp_path, True)) as stream:
            stream.write(note.encode())
        if not fs.rename(
            temp_path, _resolve_hadoop_path(self._spark, join(self._folder, name))[1]
        ):
            raise OSError(f"Could not record {name} in {self._folder}")

    def note(self, name: str) -> str:
        """Return the contents of the marker file for step `name`."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, join(self._folder, name))
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
