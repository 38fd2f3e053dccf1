"""Issue change histories: one row per changed item, status intervals, reopenings, hot fields.

Each fetch of an issue carries its changelog again, so items are identified by
``(issue_key, history_id, item_no)`` and taken from the largest fetch_id. The de-duplication is
a partial aggregation: repeated items collapse on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.timestamps import parse_offset_timestamp, seconds_between

# Status names (as the tracker shows them, NFC) that mean an issue is resolved or closed.
DONE_STATUSES = ("Résolu", "Fermé")


def changelog_items(parsed: DataFrame) -> DataFrame:
    """``issue_key, history_id, item_no, changed_at, author, field, from_string, to_string``."""
    histories = parsed.where("valid").select(
        "fetch_id",
        F.col("key").alias("issue_key"),
        F.explode(F.try_variant_get(F.col("v"), "$.changelog.histories", "array<variant>")).alias("h"),
    )
    h = F.col("h")
    items = histories.select(
        "fetch_id",
        "issue_key",
        F.try_variant_get(h, "$.id", "string").alias("history_id"),
        F.try_variant_get(h, "$.created", "string").alias("created"),
        F.try_variant_get(h, "$.author.name", "string").alias("author"),
        F.posexplode(F.try_variant_get(h, "$.items", "array<variant>")).alias("pos", "item"),
    )
    it = F.col("item")
    flat = items.select(
        "issue_key",
        "history_id",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        F.struct(
            F.col("fetch_id"),
            parse_offset_timestamp(F.col("created")).alias("changed_at"),
            F.col("author"),
            F.try_variant_get(it, "$.field", "string").alias("field"),
            F.try_variant_get(it, "$.fromString", "string").alias("from_string"),
            F.try_variant_get(it, "$.toString", "string").alias("to_string"),
        ).alias("item"),
    )
    return (
        flat.groupBy("issue_key", "history_id", "item_no")
        .agg(F.max("item").alias("best"))
        .select(
            "issue_key",
            "history_id",
            "item_no",
            "best.changed_at",
            "best.author",
            "best.field",
            "best.from_string",
            "best.to_string",
        )
    )


def time_in_status(items: DataFrame) -> DataFrame:
    """``issue_key, status, seconds, n_entries``: closed intervals between status changes."""
    changes = items.where((F.col("field") == "status") & F.col("changed_at").isNotNull())
    w = Window.partitionBy("issue_key").orderBy("changed_at", "history_id", "item_no")
    intervals = changes.select(
        "issue_key",
        F.col("to_string").alias("status"),
        seconds_between(F.col("changed_at"), F.lead("changed_at").over(w)).alias("seconds"),
    ).where(F.col("seconds").isNotNull())
    return intervals.groupBy("issue_key", "status").agg(
        F.sum("seconds").alias("seconds"), F.count(F.lit(1)).alias("n_entries")
    )


def reopened_issues(items: DataFrame, done: tuple[str, ...] = DONE_STATUSES) -> DataFrame:
    """``issue_key, n_reopened, last_reopened_at``: status moves out of a done status."""
    reopen = (
        (F.col("field") == "status")
        & F.col("from_string").isin(list(done))
        & ~F.coalesce(F.col("to_string").isin(list(done)), F.lit(False))
    )
    return (
        items.where(reopen)
        .groupBy("issue_key")
        .agg(F.count(F.lit(1)).alias("n_reopened"), F.max("changed_at").alias("last_reopened_at"))
    )


def top_changed_fields(items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` fields changed most often: ``field, n_changes, n_issues, rank``.

    Counting is distributed; only one row per distinct field name reaches the final ranking.
    """
    counts = items.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("issue_key").alias("n_issues")
    )
    ranked = counts.orderBy(F.col("n_changes").desc(), F.col("field").asc_nulls_last()).limit(top)
    w = Window.orderBy(F.col("n_changes").desc(), F.col("field").asc_nulls_last())
    return ranked.select("field", "n_changes", "n_issues", F.row_number().over(w).cast("int").alias("rank"))


def issue_periods(items: DataFrame, latest: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``issue_key, valid_from, valid_to`` and the value of each field: gapless periods from creation on.

    ``latest`` has ``created_utc`` and the present value of each field. Before a field's first change it had
    the value that this change replaced; changes dated before the creation count from the creation on.
    A new period starts only where a value differs; the last one has no end.
    """
    issues = latest.where(F.col("created_utc").isNotNull()).select("issue_key", "created_utc", *fields)
    changes = items.where(F.col("field").isin(*fields) & F.col("changed_at").isNotNull()).withColumn("turn", F.struct("changed_at", "history_id", "item_no"))

    def of(field: str, value: str):
        return F.when(F.col("field") == field, F.struct("turn", F.struct(F.col(value).alias("value")).alias("now")))

    firsts = changes.groupBy("issue_key").agg(*[F.min(of(f, "from_string"))["now"].alias(f"first_{f}") for f in fields])
    begun = [F.coalesce(f"first_{f}", F.struct(F.col(f).alias("value"))).alias(f) for f in fields]
    starts = issues.join(firsts, "issue_key", "left").select("issue_key", F.col("created_utc").alias("at"), F.lit(False).alias("later"), *begun)
    dated = changes.join(issues.select("issue_key", "created_utc"), "issue_key").withColumn("at", F.greatest("changed_at", "created_utc"))
    moves = dated.groupBy("issue_key", "at").agg(*[F.max(of(f, "to_string"))["now"].alias(f) for f in fields]).withColumn("later", F.lit(True))
    states = starts.unionByName(moves).groupBy("issue_key", "at").agg(*[F.max(F.when(F.col(f).isNotNull(), F.struct("later", f)))[f].alias(f) for f in fields])
    w = Window.partitionBy("issue_key").orderBy("at")
    filled = states.select("issue_key", "at", F.struct(*[F.last(f, ignorenulls=True).over(w)["value"].alias(f) for f in fields]).alias("state"))
    changed = filled.withColumn("before", F.lag("state").over(w)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("issue_key", F.col("at").alias("valid_from"), F.lead("at").over(w).alias("valid_to"), "state.*")


def status_flow_daily(items: DataFrame, latest: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``project_key, day, status, n_issues`` at the end of each day; statuses without issues have no row.

    An issue enters a status on the day a period begins and leaves it on the day it ends, so the work is one
    aggregation and a running sum over the days on which a status gained or lost issues.
    """
    projects = latest.where(F.col("project_key").isNotNull()).select("issue_key", "project_key")
    periods = issue_periods(items, latest, ("status",)).join(projects, "issue_key")
    enter = periods.select("project_key", "status", F.to_date("valid_from").alias("day"), F.lit(1).alias("delta"))
    leave = periods.where(F.col("valid_to").isNotNull()).select("project_key", "status", F.to_date("valid_to").alias("day"), F.lit(-1).alias("delta"))
    moved = enter.unionByName(leave).withColumn("day", F.greatest("day", F.lit(first_day)))
    deltas = moved.where(F.col("day") <= F.lit(last_day)).groupBy("project_key", "status", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("project_key", "status").orderBy("day")
    last = F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last_day))
    runs = deltas.select("project_key", "status", "day", last.alias("last"), F.sum("delta").over(w).alias("n_issues")).where("n_issues > 0")
    days = F.explode(F.sequence("day", "last", F.expr("INTERVAL 1 DAY"))).alias("day")
    return runs.select("project_key", days, "status", "n_issues")
