"""Issue versions across sync runs: latest state, state as of an instant, history, type moves.

Two orderings are used:

* by the issue's own update time (``latest_by_update``): greatest parseable ``updated``, then
  later ``fetched_at``, then larger ``fetch_id``;
* by sync run (``per_run`` then a window over the key ordered by run start): what the sync
  itself held after each run.

"Latest" is a ``max`` over a struct whose leading fields are the ordering, computed as a
partial (map-side) aggregation, so even a key refetched by every run (one automation ticket
can hold a tenth of all rows) reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.operators.spans import with_previous
from lakesync.sources.fetches import field_time, issue_id, issue_type, project_key, text_at, updated_text


def issue_columns(parsed: DataFrame, *extra: Column) -> DataFrame:
    """Small per-row projection of valid landed rows used by the version operators."""
    v = F.col("v")
    return parsed.where("valid").select(
        "fetch_id",
        "run_id",
        "fetched_at",
        F.col("key").alias("issue_key"),
        issue_id(v).alias("issue_id"),
        issue_type(v).alias("issue_type"),
        project_key(v).alias("project_key"),
        updated_text(v).alias("updated_text"),
        field_time(v, "updated").alias("updated_utc"),
        *extra,
    )


def latest_by_update(rows: DataFrame, key: str = "issue_key") -> DataFrame:
    """One row per key: the row with the greatest ``updated_utc`` (null lowest), then
    ``fetched_at``, then ``fetch_id``. Adds ``n_versions`` = distinct fetch_ids of the key."""
    order = ["updated_utc", "fetched_at", "fetch_id"]
    payload = [c for c in rows.columns if c not in order and c != key]
    best = F.max(F.struct(*order, *payload)).alias("best")
    return (
        rows.groupBy(key)
        .agg(best, F.count_distinct("fetch_id").alias("n_versions"))
        .select(key, "best.*", "n_versions")
    )


def per_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (run_id, issue_key): the largest fetch_id, with the run's ``started_at``.

    Rows of runs missing from ``runs`` are dropped (inner join with the small run table).
    """
    payload = [c for c in rows.columns if c not in ("run_id", "issue_key", "fetch_id")]
    kept = (
        rows.groupBy("run_id", "issue_key")
        .agg(F.max(F.struct("fetch_id", *payload)).alias("best"))
        .select("run_id", "issue_key", "best.*")
    )
    return kept.join(runs.select("run_id", "started_at"), "run_id")


def latest_by_run(kept: DataFrame) -> DataFrame:
    """One row per key from :func:`per_run` output: the latest run (started_at, run_id)."""
    payload = [c for c in kept.columns if c not in ("issue_key", "started_at", "run_id")]
    return (
        kept.groupBy("issue_key")
        .agg(F.max(F.struct("started_at", "run_id", *payload)).alias("best"))
        .select("issue_key", "best.*")
    )


def run_order(key: str = "issue_key") -> Window:
    return Window.partitionBy(key).orderBy("started_at", "run_id")


def type_changes(kept: DataFrame) -> DataFrame:
    """Kept rows whose type differs (null-safe) from the key's previous kept row."""
    told = with_previous(kept, "issue_key", "started_at", ["started_at", "run_id"], "issue_type", "before")
    moved = F.col("before").isNotNull() & ~F.col("issue_type").eqNullSafe(F.col("before.issue_type"))
    return told.where(moved).select(
        "issue_key", "run_id", F.col("before.issue_type").alias("from_type"), F.col("issue_type").alias("to_type"), F.col("started_at").alias("changed_at")
    )


def version_history(kept: DataFrame) -> DataFrame:
    """Validity intervals: a new version starts when ``updated_text`` changes (null-safe)."""
    w = run_order()
    prev = F.lag("updated_text").over(w)
    rn = F.row_number().over(w)
    starts = kept.select(
        "issue_key",
        "fetch_id",
        "issue_type",
        "started_at",
        "run_id",
        ((rn == 1) | ~F.col("updated_text").eqNullSafe(prev)).alias("is_start"),
    ).where("is_start")
    w2 = run_order()
    return starts.select(
        "issue_key",
        F.row_number().over(w2).cast("int").alias("version_no"),
        "fetch_id",
        "issue_type",
        F.col("started_at").alias("valid_from"),
        F.lead("started_at").over(w2).alias("valid_to"),
    )


def unchanged_refetches(kept: DataFrame) -> DataFrame:
    """Per project: kept rows that have a previous run, and those whose update text did not move."""
    told = with_previous(kept, "issue_key", "started_at", ["started_at", "run_id"], "updated_text", "before")
    has_prev = F.col("before").isNotNull()
    flagged = told.select("project_key", has_prev.alias("has_prev"), (has_prev & (F.col("updated_text") == F.col("before.updated_text"))).alias("same"))
    return flagged.groupBy("project_key").agg(
        F.sum(F.col("has_prev").cast("long")).alias("n_refetches"),
        F.sum(F.coalesce(F.col("same"), F.lit(False)).cast("long")).alias("n_unchanged"),
    )


def state_as_of(kept: DataFrame, as_of: Column) -> DataFrame:
    """Each key's row from the latest run started at or before ``as_of``."""
    return latest_by_run(kept.where(F.col("started_at") <= as_of))


def status_name(v: Column) -> Column:
    return text_at(v, "$.fields.status.name")
