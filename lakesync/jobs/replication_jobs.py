"""Source scans over the operational tables (a Parquet folder standing in for the database)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import read_table
from lakesync.sources.database import ParquetSource

# Query run at the source by the scan report: the ledger lines booked from April 2025 on.
LEDGER_SINCE_APRIL_SQL = (
    "select entry_id, account_code, amount from ledger_lines where booked_at >= timestamp '2025-04-01 00:00:00'"
)

# The ledger is the source table ``compta.ecritures``; its Parquet copy is ``ledger_lines``.
LEDGER_SCHEMA, LEDGER_TABLE = "compta", "ecritures"


def ledger_source(spark: SparkSession, tables_dir: str) -> ParquetSource:
    path = f"{tables_dir.rstrip('/')}/ledger_lines.parquet"
    catalog = read_table(spark, tables_dir, "source_catalog").select("table_schema", "table_name", "table_type", "total_bytes")
    return ParquetSource(spark, {(LEDGER_SCHEMA, LEDGER_TABLE): path, (LEDGER_SCHEMA, "ledger_lines"): path}, catalog)


def source_query_scan(spark: SparkSession, tables_dir: str, sql: str = LEDGER_SINCE_APRIL_SQL) -> DataFrame:
    """A query run at the source, its result returned as a table, text untouched."""
    return ledger_source(spark, tables_dir).query(sql)


def source_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``compta.ecritures`` table, every column and value as stored."""
    df = ledger_source(spark, tables_dir).read_table(LEDGER_SCHEMA, LEDGER_TABLE)
    return df.select(*[F.col(c) for c in df.columns])
