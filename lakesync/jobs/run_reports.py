"""Reports over sync runs and their landings: health, replays, quarantine, restart points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.timestamps import seconds_between
from lakesync.operators import estimates, runs, trees
from lakesync.operators.backlog import latest_issues
from lakesync.session import read_table
from lakesync.sources.fetches import field_time, parse_bodies, project_key


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bodies(read_table(spark, tables_dir, "issue_fetches"))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sync_runs")


def quarantine_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.quarantine_by_run(_fetches(spark, tables_dir), _runs(spark, tables_dir))


def duplicate_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.duplicate_fetches(read_table(spark, tables_dir, "issue_fetches"))


def stale_update_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.stale_update_stamps(_fetches(spark, tables_dir), _runs(spark, tables_dir))


def sync_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.sync_run_health(_runs(spark, tables_dir), read_table(spark, tables_dir, "issue_fetches"))


def sync_restart_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.sync_restart_point(_fetches(spark, tables_dir), _runs(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.row_counts(
        read_table(spark, tables_dir, "ledger_lines"), read_table(spark, tables_dir, "issue_fetches"), _runs(spark, tables_dir)
    )


def approx_distinct_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = F.col("v")
    rows = (
        _fetches(spark, tables_dir)
        .where("valid")
        .select(
            project_key(v).alias("project_key"),
            F.trunc("fetched_at", "month").alias("month"),
            F.col("key").alias("issue_key"),
            F.try_variant_get(v, "$.fields.assignee.name", "string").alias("assignee"),
        )
    )
    return estimates.approx_distinct(
        rows, ["project_key", "month"], {"est_issues": "issue_key", "est_assignees": "assignee"}
    )


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = F.col("v")
    rows = (
        _fetches(spark, tables_dir)
        .where("valid")
        .select("fetch_id", project_key(v).alias("project_key"), "fetched_at", field_time(v, "updated").alias("updated_utc"))
        .dropDuplicates(["fetch_id"])
        .where(F.col("updated_utc").isNotNull())
        .select("project_key", seconds_between(F.col("updated_utc"), F.col("fetched_at")).alias("lag"))
    )
    return estimates.approx_percentiles(rows, ["project_key"], "lag", {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99})


def subtask_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_issues(_fetches(spark, tables_dir))
    return trees.resolve_roots(latest.select("issue_key", "parent_key"))
