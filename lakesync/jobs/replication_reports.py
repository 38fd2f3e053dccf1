"""Reports over the source catalog, column metadata, copy logs and the copied ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesync.operators import catalog as cat
from lakesync.operators import copies, ledger
from lakesync.operators.schema import decimals_to_float
from lakesync.session import read_table

# Top-level decimal columns of the ledger table that the copy turns into floats.
LEDGER_DECIMALS = ["ref_number", "amount", "vat_rate"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def catalog_discover(spark: SparkSession, tables_dir: str, schema: str = "compta") -> DataFrame:
    return cat.discover(_t(spark, tables_dir, "source_catalog"), schema).select("table_oid", "table_name", "table_type")


def tables_exclude(
    spark: SparkSession, tables_dir: str, schema: str = "compta", exclude: tuple[str, ...] = ("audit", "Budget_Lignes")
) -> DataFrame:
    tables = cat.discover(_t(spark, tables_dir, "source_catalog"), schema)
    return cat.select_tables(tables, exclude=list(exclude)).select("table_oid", "table_name")


def tables_only(
    spark: SparkSession,
    tables_dir: str,
    schema: str = "compta",
    only: tuple[str, ...] = ("accounts", "audit", "Budget_Lignes"),
    exclude: tuple[str, ...] = ("audit",),
) -> DataFrame:
    tables = cat.discover(_t(spark, tables_dir, "source_catalog"), schema)
    return cat.select_tables(tables, exclude=list(exclude), only=list(only)).select("table_oid", "table_name")


def drop_unsupported_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.supported_columns(_t(spark, tables_dir, "source_catalog"), _t(spark, tables_dir, "source_columns"))


def size_repartition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "source_catalog").select(
        "table_oid", "table_schema", "table_name", "total_bytes", cat.partition_count("total_bytes").alias("partitions")
    )


def schema_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.schema_delta(
        _t(spark, tables_dir, "source_catalog"), _t(spark, tables_dir, "source_columns"), _t(spark, tables_dir, "target_columns")
    )


def recreate_on_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.recreate_on_drift(
        _t(spark, tables_dir, "source_catalog"), _t(spark, tables_dir, "source_columns"), _t(spark, tables_dir, "target_columns")
    )


def verify_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies.verify_write(_t(spark, tables_dir, "copy_attempts"))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies.run_report(_t(spark, tables_dir, "copy_attempts"), _t(spark, tables_dir, "source_catalog"))


def replicate_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies.replicate_resume(_t(spark, tables_dir, "copy_attempts"), _t(spark, tables_dir, "source_catalog"))


def table_copy_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies.table_copy_health(_t(spark, tables_dir, "copy_attempts"), _t(spark, tables_dir, "source_catalog"))


def decimal_to_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    casted = decimals_to_float(_t(spark, tables_dir, "ledger_lines"))
    return casted.select("entry_id", *LEDGER_DECIMALS)


def float_precision_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.float_precision_loss(_t(spark, tables_dir, "ledger_lines"), LEDGER_DECIMALS)


def float_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.float_key_collisions(_t(spark, tables_dir, "ledger_lines"))


def blank_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.blank_text_audit(_t(spark, tables_dir, "ledger_lines"))


def ledger_account_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_account_monthly(_t(spark, tables_dir, "ledger_lines"))

