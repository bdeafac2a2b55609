"""Parallel reads and writes of relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from syllabase.sources.warehouse import Table

DATABASE_URL_KEY = "spark.syllabase.database.url"
MAX_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties (such as `user`) and a limit on open connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured under DATABASE_URL_KEY in the session.

        If it is unset, a local session falls back to a new in-memory Derby database, which ships
        with Spark. That database is only visible to its own process, so it cannot serve a cluster.
        """
        if url := spark.conf.get(DATABASE_URL_KEY, None):
            return cls(spark, url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {DATABASE_URL_KEY} to a database that all executors can reach."
            )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def publish(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite the database table of the same name, creating it if needed.

        Tasks write to a staging table, whose rows are then copied to the target in one transaction,
        so readers never see partial data. `df` is evaluated more than once.
        """
        df = table.bind(df)
        staging_table = f"{table.name}_{uuid.uuid4().hex[:8]}"
        self._upload(df.filter(lit(False)), table.name, "ignore")
        self._upload(df.filter(lit(False)), staging_table, "error")
        try:
            self._upload_exactly(df, staging_table)
            self._execute(
                f"DELETE FROM {table.name}",
                f"INSERT INTO {table.name} SELECT * FROM {staging_table}",
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read(self, table: Table) -> DataFrame:
        """Read a table range-partitioned on its first integer column, one range per connection."""
        properties = {**self.properties, "fetchsize": str(self.rows_per_trip)}
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table.name, properties=properties
        )
        integer_cols = [
            f.name for f in table.schema if isinstance(f.dataType, IntegralType)
        ]
        if not integer_cols:
            return table.bind(unpartitioned_df)
        lower_bound, upper_bound = (
            unpartitioned_df.agg(F.min(integer_cols[0]), F.max(integer_cols[0]))
            .fillna(0)
            .first()
        )
        partitioned_df = self.spark.read.jdbc(
            self.url,
            table.name,
            integer_cols[0],
            lower_bound,
            upper_bound,
            self.connections,
            properties=properties,
        )
        return table.bind(partitioned_df)

    def _upload_exactly(self, df: DataFrame, table_name: str) -> None:
        """Upload `df` and verify the row count, clearing the table and retrying on a mismatch.

        A task that fails just after committing is rerun and inserts duplicate rows.
        """
        expected_count = df.count()
        for _ in range(MAX_UPLOAD_ATTEMPTS):
            self._upload(df, table_name, "append")
            count_query = f"(SELECT COUNT(*) AS uploaded FROM {table_name}) counted"
            count_df = self.spark.read.jdbc(
                self.url, count_query, properties=dict(self.properties)
            )
            if count_df.first()[0] == expected_count:
                return
            self._execute(f"DELETE FROM {table_name}")
        raise RuntimeError(
            f"{table_name} did not receive exactly {expected_count} rows"
        )

    def _upload(self, df: DataFrame, table_name: str, mode: str) -> None:
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.rows_per_trip
        )
        writer.jdbc(self.url, table_name, mode, dict(self.properties))

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction, which Spark's JDBC writer cannot do."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
