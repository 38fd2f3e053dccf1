"""Reports over each issue's latest version: resolution times, creation counts, backlog, load.

The latest version of an issue is chosen by its own update time (see
:func:`lakesync.operators.versions.latest_by_update`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import seconds_between
from lakesync.operators.versions import latest_by_update
from lakesync.sources.fetches import field_time, issue_type, project_key, text_at


def latest_issues(parsed: DataFrame) -> DataFrame:
    """Latest version per key with the columns the reports use."""
    v = F.col("v")
    rows = parsed.where("valid").select(
        F.col("key").alias("issue_key"),
        "fetch_id",
        "fetched_at",
        field_time(v, "updated").alias("updated_utc"),
        project_key(v).alias("project_key"),
        issue_type(v).alias("issue_type"),
        field_time(v, "created").alias("created_utc"),
        field_time(v, "resolutiondate").alias("resolved_utc"),
        F.coalesce(F.is_variant_null(F.try_variant_get(v, "$.fields.resolutiondate", "variant")), F.lit(True)).alias(
            "unresolved"
        ),
        text_at(v, "$.fields.duedate").alias("due_text"),
        F.try_variant_get(v, "$.fields.assignee.name", "string").alias("assignee"),
        F.try_variant_get(v, "$.fields.priority.name", "string").alias("priority"),
        F.try_variant_get(v, "$.fields.parent.key", "string").alias("parent_key"),
        F.try_variant_get(v, "$.fields.status.name", "string").alias("status"),
    )
    return latest_by_update(rows)


def resolution_time(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("created_utc").isNotNull() & F.col("resolved_utc").isNotNull()).select(
        "issue_key",
        "issue_type",
        "created_utc",
        "resolved_utc",
        seconds_between(F.col("created_utc"), F.col("resolved_utc")).alias("seconds"),
    )


def issues_created_daily(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("created_utc").isNotNull())
        .groupBy("project_key", F.to_date("created_utc").alias("day"))
        .agg(F.count_distinct("issue_key").alias("n_issues"))
    )


def open_backlog_daily(latest: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Open issues per project at the end of each day ``first_day..last_day``, zeros included.

    An issue is open on day d when ``date(created) <= d < date(resolved)`` (never, when it was
    resolved on or before its creation day). Each such issue adds +1 on its creation day and -1
    on its resolution day; a running sum over the days of a project
    gives the backlog, so the work is one aggregation plus a window over one row per day.
    """
    issues = latest.where(F.col("created_utc").isNotNull() & F.col("project_key").isNotNull()).select(
        "project_key", F.to_date("created_utc").alias("cd"), F.to_date("resolved_utc").alias("rd")
    )
    start = F.lit(first_day)
    ever_open = issues.where(F.col("rd").isNull() | (F.col("rd") > F.col("cd")))
    opens = ever_open.select("project_key", F.greatest("cd", start).alias("day"), F.lit(1).alias("delta"))
    closes = ever_open.where(F.col("rd").isNotNull()).select(
        "project_key", F.greatest("rd", start).alias("day"), F.lit(-1).alias("delta")
    )
    deltas = opens.unionByName(closes).groupBy("project_key", "day").agg(F.sum("delta").alias("delta"))
    days = latest.where(F.col("project_key").isNotNull()).select("project_key").distinct().select(
        "project_key", F.explode(F.sequence(start, F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    w = Window.partitionBy("project_key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = days.join(deltas, ["project_key", "day"], "left")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(w)
    return grid.select("project_key", "day", running.cast("long").alias("n_open"))


def assignee_open_load(latest: DataFrame) -> DataFrame:
    return (
        latest.where("unresolved")
        .groupBy("assignee", "priority")
        .agg(F.count_distinct("issue_key").alias("n_open"))
    )


def overdue_issues(latest: DataFrame, reference_day: dt.date) -> DataFrame:
    due = F.when(F.col("due_text").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("due_text"), "yyyy-MM-dd"))
    rows = latest.select("issue_key", due.alias("due"), F.to_date("resolved_utc").alias("resolved_on"))
    ref = F.lit(reference_day)
    late = F.col("due").isNotNull() & (
        (F.col("resolved_on") > F.col("due")) | (F.col("resolved_on").isNull() & (ref > F.col("due")))
    )
    return rows.where(late).select(
        "issue_key", "due", "resolved_on", F.datediff(F.coalesce("resolved_on", ref), "due").cast("int").alias("days_late")
    )
