"""Relational database access over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import MissingInputError
from quarterbook.session import is_local

log = logging.getLogger(__name__)

# Each JDBC config key is this prefix followed by one of these names.
SETTING_PREFIX = "spark.quarterbook.jdbc."
SETTING_NAMES = ("url", "user", "password", "connections")


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, credentials and a per-job limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    login: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return the affected row count of each."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeLargeUpdate(statement)
                    for statement in statements
                ]
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
        return row_counts

    def column_sizes(self, table: str) -> dict[str, int]:
        """Return the declared column sizes of a table in the current schema, or an empty dict if it is missing."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            columns = metadata.getColumns(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return {
                row.getString("COLUMN_NAME").lower(): row.getInt("COLUMN_SIZE")
                for row in _iter_result_set(columns)
            }

    def longest_text(self) -> int:
        """Return the maximum ``VARCHAR`` length that the database supports."""
        with self._connection() as connection:
            types = _iter_result_set(connection.getMetaData().getTypeInfo())
            return max(
                row.getInt("PRECISION")
                for row in types
                if row.getString("TYPE_NAME").upper() == "VARCHAR"
            )

    def widen(self, table: str, column: str, size: int) -> None:
        """Increase the length of a ``VARCHAR`` column."""
        is_mysql = self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
        alter_clause = (
            f"MODIFY {column}" if is_mysql else f"ALTER COLUMN {column} SET DATA TYPE"
        )
        self.execute(f"ALTER TABLE {table} {alter_clause} VARCHAR({size})")

    @contextmanager
    def scratch_table(self, prefix: str, columns: Mapping[str, str]) -> Iterator[str]:
        """Create a staging table without keys and drop it on exit. Its unique name isolates concurrent loads."""
        table = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self.execute(
            f"CREATE TABLE {table} ({', '.join(f'{name} {sql_type}' for name, sql_type in columns.items())})"
        )
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    def append(self, df: DataFrame, table: str) -> None:
        """Batch-insert rows in parallel. A retried task may insert duplicates."""
        options = {"batchsize": "10000", **self.login}
        df.repartition(self.connections, df.columns[0]).write.jdbc(
            self.url, table, "append", options
        )

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the numeric ``key`` column."""
        bounds_query = f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}) key_span"
        low, high = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.login
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            table,
            key,
            low or 0,
            high or 0,
            self.connections,
            properties=self.login,
        )
        return df.toDF(*(name.lower() for name in df.columns))

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.login)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the Spark session.

    Without a JDBC URL, a local session falls back to an in-memory database using the Derby library bundled with
    Spark. It opens no port and is dropped on exit. Other processes cannot access it, so a cluster requires an
    external database.
    """
    settings = {
        name: spark.conf.get(SETTING_PREFIX + name, None) for name in SETTING_NAMES
    }
    if settings["url"]:
        credentials = {
            name: settings[name]
            for name in ("user", "password")
            if settings[name] is not None
        }
        yield Database(
            spark,
            settings["url"],
            credentials,
            int(settings["connections"] or Database.connections),
        )
        return
    if not is_local(spark):
        raise MissingInputError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach."
        )

    log.warning(
        "%surl is not set, so this is a trial load into memory.", SETTING_PREFIX
    )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trial{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _iter_result_set(result_set: JavaObject) -> Iterator[JavaObject]:
    """Iterate over the rows of a JDBC result set."""
    while result_set.next():
        yield result_set
