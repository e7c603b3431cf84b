"""JDBC table storage with the same read and write interface as `Warehouse`."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shelfcast.functions.parsing import quoted_column
from shelfcast.sources.warehouse import LOAD_COLUMN

# Added to tables created by this module so that JDBC reads can be partitioned across connections.
PARTITION_COLUMN = "read_slice"
NUM_HASH_BUCKETS = 1024

# SQLSTATE codes for a missing table in Derby, PostgreSQL, MySQL, SQL Server and Db2.
TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42P01", "42S02", "S0002", "42704")


def quote_identifier(identifier: str) -> str:
    """Quote and escape a SQL identifier, making it case-sensitive."""
    return '"' + identifier.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC database. The URL and credentials are supplied by the caller and excluded from `repr`.

    `options` are passed to Spark's JDBC source, for example `user` and `password`.
    `table_names` maps the library's table names to those of an existing database.
    `split_columns` maps each table to a numeric or date partition column for parallel reads.
    It defaults to `PARTITION_COLUMN` for tables created by this class, otherwise to the first integer column.
    `connections` limits the number of concurrent JDBC connections.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_rows: int = 10_000

    def has(self, name: str) -> bool:
        """Return whether the table exists. Other errors, such as authentication failures, are re-raised."""
        try:
            self._reader(dbtable=self._table(name)).load()
        except Py4JJavaError as error:
            if self._sql_state(error.java_exception) not in TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def read(self, name: str) -> DataFrame:
        """Read the table. Projections and filters on the result are pushed down to the database."""
        df = self._reader(dbtable=self._table(name)).load()
        integer_cols = (
            column for column, data_type in df.dtypes if data_type in ("int", "bigint")
        )
        partition_col = self.split_columns.get(
            name,
            (
                PARTITION_COLUMN
                if PARTITION_COLUMN in df.columns
                else next(integer_cols, None)
            ),
        )
        if partition_col is not None:
            bounds_query = f"SELECT MIN({quote_identifier(partition_col)}) AS low, MAX({quote_identifier(partition_col)}) AS high FROM {self._table(name)}"
            lower_bound, upper_bound = self._reader(query=bounds_query).load().first()
            if lower_bound is not None:
                df = self._reader(
                    dbtable=self._table(name),
                    partitionColumn=partition_col,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                ).load()
        return df.drop(PARTITION_COLUMN)

    def read_columns(self, name: str, aliases: Mapping[str, str]) -> DataFrame:
        """Read only the columns in `aliases`, which maps source column names to output names."""
        return self.read(name).select(
            *(quoted_column(column).alias(alias) for column, alias in aliases.items())
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, then read it back."""
        self._write(name, _add_partition_column(df), "overwrite")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if it does not exist, then read it back."""
        needs_partition_col = (
            not self.has(name)
            or PARTITION_COLUMN
            in self._reader(dbtable=self._table(name)).load().columns
        )
        self._write(
            name, _add_partition_column(df) if needs_partition_col else df, "append"
        )
        return self.read(name)

    def append_once(
        self,
        name: str,
        df: DataFrame,
        load_id: int | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Idempotently append rows tagged with `load_id`, replacing that load's rows. `partition_by` is ignored."""
        if self.has(name):
            self._execute(
                f"DELETE FROM {self._table(name)} WHERE {quote_identifier(LOAD_COLUMN)} = ?",
                str(load_id),
            )
        tagged_df = _add_partition_column(df).withColumn(LOAD_COLUMN, lit(str(load_id)))
        self._write(
            name,
            tagged_df,
            "append",
            createTableColumnTypes=f"`{LOAD_COLUMN}` VARCHAR(200)",
        )

    def _table(self, name: str) -> str:
        return quote_identifier(self.table_names.get(name, name))

    def _reader(self, **options: object) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.batch_rows
        )
        return (
            reader.option("preferTimestampNTZ", True)
            .options(**self.options)
            .options(**options)
        )

    def _write(self, name: str, df: DataFrame, mode: str, **options: object) -> None:
        writer = df.repartition(self.connections).write.format("jdbc").mode(mode)
        writer = writer.options(
            url=self.url, dbtable=self._table(name), batchsize=self.batch_rows
        )
        writer.options(**self.options).options(**options).save()

    def _execute(self, sql: str, bind_value: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            statement = connection.prepareStatement(sql)
            statement.setString(1, bind_value)
            statement.executeUpdate()

    def _sql_state(self, error: JavaObject | None) -> str | None:
        gateway = self.spark.sparkContext._gateway
        while error is not None and not is_instance_of(
            gateway, error, "java.sql.SQLException"
        ):
            error = error.getCause()
        return error and error.getSQLState()


def _add_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, pmod(F.hash("*"), lit(NUM_HASH_BUCKETS)))
