"""Resolve a job's `data` and `out` arguments to a `Warehouse` or `Database`."""

from pyspark.sql import SparkSession

from shelfcast.session import new_scratch_path
from shelfcast.sources.database import Database
from shelfcast.sources.warehouse import Warehouse

Store = Warehouse | Database
Folder = str | Warehouse
Location = str | Store


def open_folder(spark: SparkSession, folder: Folder | None) -> Warehouse:
    """Return the warehouse at `folder`, or a new, empty one in shared scratch storage if `folder` is None."""
    if isinstance(folder, Database):
        raise TypeError(
            "This job works with files, so it needs a folder and not a database"
        )
    if isinstance(folder, Warehouse):
        return folder
    return Warehouse(spark, new_scratch_path(spark) if folder is None else folder)


def open_store(spark: SparkSession, location: Location | None) -> Store:
    """Like `open_folder`, but also accept a `Database`, for jobs that only read or overwrite tables."""
    return location if isinstance(location, Database) else open_folder(spark, location)
