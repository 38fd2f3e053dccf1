"""Source databases: JDBC connections, or a folder of Parquet tables standing in for one.

A source offers the three things the replication job needs: its catalog (which tables and
views a schema holds, with their size when known), a whole-table read, and a query run at the
source. Only catalog rows and one size number per table reach the driver; table data is
always read by the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """SQL a source database needs for discovery and sizing, and how it quotes names."""

    name: str
    driver: str
    catalog_sql: str
    size_sql: str | None
    quote: str = '"'
    fetchsize: int = 10_000

    def qualified(self, schema: str, table: str) -> str:
        q = self.quote
        return f"{q}{schema.replace(q, q + q)}{q}.{q}{table.replace(q, q + q)}{q}"


# Catalog and size queries of the supported databases. Views are listed too.
POSTGRESQL = Dialect(
    "postgresql",
    "org.postgresql.Driver",
    "SELECT table_schema, table_name, table_type FROM information_schema.tables",
    "SELECT pg_total_relation_size('{qualified}') AS total_bytes",
)
ORACLE = Dialect(
    "oracle",
    "oracle.jdbc.OracleDriver",
    "SELECT owner AS table_schema, table_name, 'BASE TABLE' AS table_type FROM all_tables",
    "SELECT SUM(bytes) AS total_bytes FROM dba_segments WHERE owner = '{schema}' AND segment_name = '{table}'",
)
DERBY = Dialect(
    "derby",
    "org.apache.derby.jdbc.EmbeddedDriver",
    "SELECT s.schemaname AS table_schema, t.tablename AS table_name, "
    "CASE t.tabletype WHEN 'V' THEN 'VIEW' ELSE 'BASE TABLE' END AS table_type "
    "FROM sys.systables t JOIN sys.sysschemas s ON t.schemaid = s.schemaid WHERE t.tabletype IN ('T', 'V')",
    None,
)


def jdbc_url(url: str) -> str:
    """Add the ``jdbc:`` prefix only when it is missing."""
    return url if url.startswith("jdbc:") else f"jdbc:{url}"


@dataclass
class JdbcSource:
    """A database reached over JDBC; every read runs on the executors."""

    spark: SparkSession
    url: str
    dialect: Dialect
    properties: dict = field(default_factory=dict)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", jdbc_url(self.url)).option("driver", self.dialect.driver)
        reader = reader.option("fetchsize", str(self.dialect.fetchsize))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` at the source; values come back as the driver gives them (no trimming)."""
        return self._reader().option("query", sql).load()

    def catalog(self) -> DataFrame:
        return self.query(self.dialect.catalog_sql)

    def table_size(self, schema: str, table: str) -> int | None:
        """Bytes of the table as the source reports them; None when unknown or not reportable."""
        if not self.dialect.size_sql:
            return None
        sql = self.dialect.size_sql.format(
            qualified=self.dialect.qualified(schema, table).replace("'", "''"), schema=schema, table=table
        )
        try:
            row = self.query(sql).first()
        except Exception:  # an unknown size must never fail a copy
            return None
        return int(row[0]) if row is not None and row[0] is not None else None

    def read_table(
        self, schema: str, table: str, partition_column: str | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Read a whole table, qualified and quoted. With a numeric ``partition_column`` the read
        is split into ``num_partitions`` ranges between its minimum and maximum (pushed down)."""
        name = self.dialect.qualified(schema, table)
        if not partition_column or not num_partitions or num_partitions < 2:
            return self._reader().option("dbtable", name).load()
        q = self.dialect.quote
        col = f"{q}{partition_column}{q}"
        bounds = self.query(f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {name}").first()
        if bounds is None or bounds[0] is None:
            return self._reader().option("dbtable", name).load()
        lo, hi = bounds[0], bounds[1]
        return (
            self._reader()
            .option("dbtable", name)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions))
            .load()
        )


@dataclass
class ParquetSource:
    """A folder of Parquet tables standing in for a source database.

    ``tables`` maps ``(schema, table)`` to a Parquet folder; ``catalog_df`` lists the tables
    (``table_schema, table_name, table_type, total_bytes``). Queries run through Spark SQL over
    temporary views named after the tables.
    """

    spark: SparkSession
    tables: dict
    catalog_df: DataFrame

    def catalog(self) -> DataFrame:
        return self.catalog_df

    def table_size(self, schema: str, table: str) -> int | None:
        """Bytes the catalog lists, or those of the folder if it has outgrown them; None when unknown."""
        rows = (
            self.catalog_df.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
            .select("total_bytes")
            .collect()
        )
        if not rows or not rows[0][0]:
            return None
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.tables[(schema, table)])
        stored = path.getFileSystem(context._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
        return max(rows[0][0], stored)

    def read_table(self, schema: str, table: str, partition_column: str | None = None, num_partitions: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.tables[(schema, table)])

    def query(self, sql: str) -> DataFrame:
        for (_, table), path in self.tables.items():
            self.spark.read.parquet(path).createOrReplaceTempView(table)
        return self.spark.sql(sql)

