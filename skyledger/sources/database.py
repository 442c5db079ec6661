"""JDBC access to an external SQL database. Executors transfer the data; the driver runs the DDL."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local, new_scratch_path

URL_CONF_KEY = "spark.skyledger.database.url"

_STANDARD_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# Spark-to-SQL type mappings per dialect. Both databases support transactional DROP and RENAME.
COLUMN_TYPES = {
    "postgresql": _STANDARD_TYPES
    | {"string": "TEXT", "json": "JSONB", "timestamp": "TIMESTAMPTZ"},
    "derby": _STANDARD_TYPES
    | {"string": "VARCHAR(32672)", "json": "CLOB", "timestamp": "TIMESTAMP"},
}


class RowCountMismatchError(RuntimeError):
    """Raised when the row count in the database differs from the number of rows written."""


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class SqlDatabase:
    """JDBC client. ``properties`` are passed to each connection; ``connections`` caps parallelism per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        dialect = url.removeprefix("jdbc:").partition(":")[0]
        if dialect not in COLUMN_TYPES:
            raise ValueError(
                f"Supported databases are {', '.join(COLUMN_TYPES)}; got {dialect}."
            )
        self.spark = spark
        self.url = url
        self.connections = connections
        self._types = COLUMN_TYPES[dialect]
        self._rename = (
            "RENAME TABLE {} TO {}"
            if dialect == "derby"
            else "ALTER TABLE {} RENAME TO {}"
        )
        # PostgreSQL only accepts strings for a JSONB column if they are sent as untyped parameters.
        self._properties = (
            {"stringtype": "unspecified"} if dialect == "postgresql" else {}
        ) | dict(properties or {})

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table or view with its source schema, in parallel by ranges of ``partition_column`` if given."""
        reader = self.spark.read.option("fetchsize", 1000)
        if partition_column:
            column = _quote_identifier(partition_column)
            lower_bound, upper_bound = self._first_row(
                f"SELECT MIN({column}), MAX({column}) FROM {_quote_identifier(name)}"
            )
            bounds = {"lowerBound": lower_bound or 0, "upperBound": upper_bound or 0}
            reader = reader.options(
                partitionColumn=partition_column,
                numPartitions=self.connections,
                **bounds,
            )
        return reader.jdbc(
            self.url, _quote_identifier(name), properties=self._properties
        )

    def count(self, name: str) -> int:
        return self._first_row(f"SELECT COUNT(*) FROM {_quote_identifier(name)}")[0]

    def kind_of(self, name: str) -> str | None:
        """Return the table type (``TABLE``, ``VIEW``, etc.), or None if ``name`` is not in the current schema."""
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return result_set.getString("TABLE_TYPE")
        return None

    def primary_key(self, name: str) -> list[str]:
        with self._transaction() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                None, connection.getSchema(), name
            )
            key_positions = {}
            while result_set.next():
                key_positions[result_set.getString("COLUMN_NAME")] = result_set.getInt(
                    "KEY_SEQ"
                )
        return sorted(key_positions, key=key_positions.get)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        primary_key: Sequence[str] = (),
        not_null: Sequence[str] = (),
        json_columns: Sequence[str] = (),
    ) -> int:
        """Load ``df`` into a staging table, swap it in atomically, and return the row count.

        Readers see the old table or view until the swap, and it stays in place on failure. A task that
        is lost just after committing is retried and inserts duplicates, so the row count is validated.
        """
        staging_table = f"{name}__incoming"
        column_defs = [
            f"{_quote_identifier(column)} {self._types['json' if column in json_columns else dtype]}"
            + (" NOT NULL" if column in (*not_null, *primary_key) else "")
            for column, dtype in df.dtypes
        ]
        self.execute(
            *self._dropping(staging_table),
            f"CREATE TABLE {_quote_identifier(staging_table)} ({', '.join(column_defs)})",
        )

        writer = df.write.options(
            numPartitions=self.connections,
            batchsize=5000,
            isolationLevel="READ_COMMITTED",
        )
        writer.jdbc(
            self.url, _quote_identifier(staging_table), "append", self._properties
        )
        source_count = df.count()
        target_count = self.count(staging_table)
        if target_count != source_count:
            raise RowCountMismatchError(
                f"{name}: sent {source_count} rows, but the database holds {target_count}."
            )
        if primary_key:
            self.execute(
                f"ALTER TABLE {_quote_identifier(staging_table)} ADD PRIMARY KEY ({', '.join(map(_quote_identifier, primary_key))})"
            )

        self.execute(
            *self._dropping(name),
            self._rename.format(
                _quote_identifier(staging_table), _quote_identifier(name)
            ),
        )
        return target_count

    def _dropping(self, name: str) -> list[str]:
        table_type = self.kind_of(name)
        if table_type not in (None, "TABLE", "VIEW", "MATERIALIZED VIEW"):
            raise ValueError(
                f"{name} is a {table_type} and cannot be replaced by a table."
            )
        return [f"DROP {table_type} {_quote_identifier(name)}"] if table_type else []

    def _first_row(self, query: str) -> list:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getObject(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[SqlDatabase]:
    """Yield the database configured by ``spark.skyledger.database.url``.

    If the URL is unset, a local session falls back to Spark's embedded Derby engine in a new scratch
    directory. This is meant for trial runs: it needs no server and is visible only to this process.
    """
    if url := spark.conf.get(URL_CONF_KEY, None):
        yield SqlDatabase(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_CONF_KEY} to a database that all executors can reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:" + new_scratch_path(spark, "database").removeprefix("file:")
    try:
        yield SqlDatabase(spark, f"{url};create=true")
    finally:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
