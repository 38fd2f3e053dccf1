"""Replication batch logs: write verification, per-table reports, restart lists, staleness.

A log line can be written twice, whole, so every report first keeps one line per attempt_id.
A write is verified when the target exists afterwards and is new or carries a strictly later
version than before; the copy must also have finished without error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions.timestamps import seconds_between


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["attempt_id"])


def version_advanced() -> Column:
    after, before = F.col("version_after"), F.col("version_before")
    return after.isNotNull() & (before.isNull() | (after > before))


def copy_succeeded() -> Column:
    """Finished, no error, and the target version moved (or the target is new)."""
    return F.col("ended_at").isNotNull() & F.col("error_text").isNull() & version_advanced()


def verify_write(attempts: DataFrame) -> DataFrame:
    """``attempt_id, table_oid, verified`` for both write modes; an error text fails the check."""
    return distinct_attempts(attempts).select(
        "attempt_id", "table_oid", (version_advanced() & F.col("error_text").isNull()).alias("verified")
    )


def run_report(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``batch_id, attempt_id, table_name, status, rows_written, seconds`` per attempt."""
    ok = copy_succeeded() & F.col("rows_written").isNotNull()
    rows = distinct_attempts(attempts).join(catalog.select("table_oid", "table_name"), "table_oid", "left")
    return rows.select(
        "batch_id",
        "attempt_id",
        "table_name",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.col("rows_written")).alias("rows_written"),
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"),
    )


def failed_batches(report: DataFrame) -> DataFrame:
    """``batch_id, failed_tables``: every failed table of a batch named once, sorted."""
    return (
        report.where(F.col("status") == "failed")
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_set(F.coalesce("table_name", F.lit("?")))).alias("failed_tables"))
    )


def replicate_resume(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``batch_id, table_oid, table_schema, table_name, reason`` for tables to copy again."""
    deciding = (
        distinct_attempts(attempts)
        .groupBy("batch_id", "table_oid")
        .agg(
            F.max(
                F.struct("started_at", "attempt_id", "ended_at", "error_text", "version_before", "version_after")
            ).alias("d")
        )
        .select("batch_id", "table_oid", "d.*")
    )
    reason = (
        F.when(F.col("ended_at").isNull(), "no_end")
        .when(F.col("error_text").isNotNull(), "error")
        .when(F.col("version_after").isNull(), "target_missing")
        .when(~version_advanced(), "version_unchanged")
    )
    return (
        deciding.select("batch_id", "table_oid", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .join(catalog.select("table_oid", "table_schema", "table_name"), "table_oid", "left")
        .select("batch_id", "table_oid", "table_schema", "table_name", "reason")
    )


def table_copy_health(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog table: attempts, unverified attempts, last verified copy and its staleness."""
    distinct = distinct_attempts(attempts)
    per_table = distinct.groupBy("table_oid").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum((~copy_succeeded()).cast("long")).alias("n_unverified"),
        F.max(F.when(copy_succeeded(), F.col("started_at"))).alias("last_verified_at"),
    )
    log_end = distinct.select(F.max("started_at")).scalar()
    return catalog.select("table_oid", "table_schema", "table_name").join(per_table, "table_oid", "left").select(
        "table_oid",
        "table_schema",
        "table_name",
        F.coalesce("n_attempts", F.lit(0).cast("long")).alias("n_attempts"),
        F.coalesce("n_unverified", F.lit(0).cast("long")).alias("n_unverified"),
        "last_verified_at",
        (seconds_between(F.col("last_verified_at"), log_end) / 86400.0).alias("staleness_days"),
    )
