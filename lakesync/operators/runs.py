"""Sync-run health: landing volumes, quarantine, replays, stale stamps and restart points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import seconds_between, truncate_ntz
from lakesync.operators.spans import with_running
from lakesync.sources.fetches import field_time


def quarantine_by_run(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: distinct fetches landed, and those set aside as not JSON or without a key."""
    per_fetch = parsed.select(
        "run_id",
        "fetch_id",
        (~F.col("is_object")).alias("not_json"),
        (F.col("is_object") & ~F.col("valid")).alias("no_key"),
    ).dropDuplicates(["fetch_id"])
    counts = per_fetch.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum(F.col("not_json").cast("long")).alias("n_not_json"),
        F.sum(F.col("no_key").cast("long")).alias("n_no_key"),
    )
    return runs.select("run_id", "project_key").join(counts, "run_id", "left").select(
        "run_id",
        "project_key",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("n_fetches", "n_not_json", "n_no_key")],
    )


def duplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Per run: rows, replayed rows (rows minus distinct fetch_ids), keys landed under 2+ ids."""
    per_key = (
        fetches.where(F.col("issue_key").isNotNull())
        .groupBy("run_id", "issue_key")
        .agg(F.count_distinct("fetch_id").alias("n_ids"))
        .groupBy("run_id")
        .agg(F.sum((F.col("n_ids") >= 2).cast("long")).alias("n_repeated_keys"))
    )
    per_run = fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fetch_id").alias("n_ids")
    )
    return per_run.join(per_key, "run_id", "left").select(
        "run_id",
        "n_rows",
        (F.col("n_rows") - F.col("n_ids")).alias("n_replayed"),
        F.coalesce("n_repeated_keys", F.lit(0).cast("long")).alias("n_repeated_keys"),
    )


def run_cursors(valid_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Cursor in force when each run started: max update of the project's earlier runs, to the minute.

    ``valid_rows`` has ``run_id, updated_utc``. The per-run maximum is aggregated first, so the
    window over a project's runs sees one row per run.
    """
    per_run = valid_rows.groupBy("run_id").agg(F.max("updated_utc").alias("run_max"))
    ordered = runs.select("run_id", "project_key", "started_at").join(per_run, "run_id", "left")
    w = (
        Window.partitionBy("project_key")
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return ordered.select(
        "run_id", "project_key", "started_at", truncate_ntz(F.max("run_max").over(w), "minute").alias("cursor")
    )


def stale_update_stamps(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Fetched changes stamped at or before the cursor of their run."""
    v = F.col("v")
    rows = (
        parsed.where("valid")
        .select("fetch_id", "run_id", F.col("key").alias("issue_key"), field_time(v, "updated").alias("updated_utc"))
        .dropDuplicates(["fetch_id"])
        .join(runs.select("run_id"), "run_id", "left_semi")
    )
    cursors = run_cursors(rows, runs).select("run_id", "cursor")
    return (
        rows.join(cursors, "run_id")
        .where(F.col("updated_utc").isNotNull() & F.col("cursor").isNotNull() & (F.col("updated_utc") <= F.col("cursor")))
        .select("fetch_id", "run_id", "issue_key", "updated_utc", "cursor")
    )


def sync_run_health(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per project: run outcomes, mean duration, longest gap between starts, landed fetches."""
    w = Window.partitionBy("project_key").orderBy("started_at", "run_id")
    gaps = runs.select(
        "project_key",
        "status",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"),
        (seconds_between(F.lag("started_at").over(w), F.col("started_at")) / 3600.0).alias("gap_hours"),
    )
    per_project = gaps.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum((F.col("status") == "succeeded").cast("long")).alias("n_succeeded"),
        F.sum((F.col("status") == "failed").cast("long")).alias("n_failed"),
        F.sum((F.col("status") == "crashed").cast("long")).alias("n_crashed"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("gap_hours").alias("max_gap_hours"),
    )
    landed = (
        fetches.select("run_id", "fetch_id")
        .join(runs.select("run_id", "project_key"), "run_id")
        .groupBy("project_key")
        .agg(F.count_distinct("fetch_id").alias("n_landed"))
    )
    return per_project.join(landed, "project_key", "left").select(
        "project_key",
        "n_runs",
        "n_succeeded",
        "n_failed",
        "n_crashed",
        "avg_seconds",
        "max_gap_hours",
        F.coalesce("n_landed", F.lit(0).cast("long")).alias("n_landed"),
    )


def sync_restart_point(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per project: last succeeded run, the cursor to resume from, and runs to replay."""
    v = F.col("v")
    per_run = (
        parsed.where("valid")
        .select("run_id", field_time(v, "updated").alias("updated_utc"))
        .groupBy("run_id")
        .agg(F.max("updated_utc").alias("run_max"))
    )
    ordered = runs.select("run_id", "project_key", "started_at", "status").join(per_run, "run_id", "left")
    ok = F.col("status") == "succeeded"
    last_good = ordered.where(ok).groupBy("project_key").agg(
        F.max(F.struct("started_at", "run_id")).alias("lg")
    )
    joined = ordered.join(last_good, "project_key", "left")
    pos = F.struct("started_at", "run_id")
    upto = F.col("lg").isNotNull() & (pos <= F.col("lg"))
    after = F.col("lg").isNull() | (pos > F.col("lg"))
    return joined.groupBy("project_key").agg(
        F.max(F.col("lg.run_id")).alias("last_good_run_id"),
        F.max(F.when(upto, F.col("run_max"))).alias("resume_cursor"),
        F.sum((after & ~ok).cast("long")).alias("replay_runs"),
    )


def cursors_before(parsed: DataFrame, runs: DataFrame, before: Column) -> DataFrame:
    """``project_key, cursor``: latest update fetched by each project's runs started before an instant.

    Every project of ``runs`` has a row, with a null cursor if nothing dated was fetched by then.
    """
    fetched = parsed.where("valid").groupBy("run_id").agg(F.max(field_time(F.col("v"), "updated")).alias("run_max"))
    known = runs.select("run_id", "project_key", (F.col("started_at") < before).alias("counts")).join(fetched, "run_id", "left")
    return known.groupBy("project_key").agg(F.max(F.when(F.col("counts"), F.col("run_max"))).alias("cursor"))


def cursor_history(parsed: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, project_key, run_no, last_update`` of every succeeded run.

    A project's runs are numbered in the order they started. The cursor is the latest update among all
    valid issues fetched so far, by crashed runs too, so it never goes back.
    """
    fetched = parsed.where("valid").groupBy("run_id").agg(F.max(field_time(F.col("v"), "updated")).alias("run_max"))
    ordered = runs.select("run_id", "project_key", "started_at", "status").join(fetched, "run_id", "left")
    numbered = with_running(ordered, "project_key", "started_at", ["started_at", "run_id"], "run_max", "run_no", "last_update")
    return numbered.where("status = 'succeeded'").select("run_id", "project_key", "run_no", "last_update")


def row_counts(ledger: DataFrame, fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """``kind, subject, n``: rows of the copied table, and landed rows per sync run."""
    table = ledger.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("table").alias("kind"), F.lit("ledger_lines").alias("subject"), "n"
    )
    per_run = fetches.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    run_rows = runs.select("run_id").join(per_run, "run_id", "left").select(
        F.lit("run").alias("kind"), F.col("run_id").cast("string").alias("subject"), F.coalesce("n", F.lit(0).cast("long")).alias("n")
    )
    return table.unionByName(run_rows)

