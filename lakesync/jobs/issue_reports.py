"""Reports over landed issue pages (``issue_fetches``) and sync runs.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that
folder and returns a lazy DataFrame. Parameters have the defaults a nightly job uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions import json_walk
from lakesync.functions import text as text_fns
from lakesync.functions.timestamps import cursor_text, seconds_between, to_utc_text
from lakesync.operators import backlog, changelog
from lakesync.operators import fields as fields_ops
from lakesync.operators import incremental
from lakesync.operators import issues as ops
from lakesync.operators import versions
from lakesync.operators.naming import field_dictionary as build_field_dictionary
from lakesync.operators.naming import issue_type_tables as build_type_tables
from lakesync.operators.naming import name_clash_report as build_clash_report
from lakesync.operators.lookup import small_side
from lakesync.session import fresh_dir, read_table
from lakesync.sources.fetches import check_pages, read_stored_landing, store_landing
from lakesync.sources.fetches import field_time, parse_bodies, text_at


def _fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bodies(read_table(spark, tables_dir, "issue_fetches"))


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate the landed pages, store them once by run, and read the stored copy back."""
    folder = fresh_dir(spark, "landing")
    store_landing(check_pages(read_table(spark, tables_dir, "issue_fetches")), folder, "all")
    return read_stored_landing(spark, folder)


def land_issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed landed rows, one per valid fetch, as stored; unusable bodies went to quarantine."""
    return _landing(spark, tables_dir)[0]


def land_issue_pages_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows set aside by validation, as stored: ``fetch_id, run_id, reason``."""
    return _landing(spark, tables_dir)[1]


def issue_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.issue_scan(_fetches(spark, tables_dir))


def field_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_field_dictionary(read_table(spark, tables_dir, "issue_fields"))


def issue_type_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_type_tables(read_table(spark, tables_dir, "issue_types"))


def name_clash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_clash_report(read_table(spark, tables_dir, "issue_fields"), read_table(spark, tables_dir, "issue_types"))


def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_envelope(_fetches(spark, tables_dir))


def rename_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary = build_field_dictionary(read_table(spark, tables_dir, "issue_fields"))
    return ops.rename_fields(_fetches(spark, tables_dir), dictionary)


def exclude_fields(
    spark: SparkSession, tables_dir: str, excluded: tuple[str, ...] = ("Description", "customfield_19999", "summary")
) -> DataFrame:
    dictionary = build_field_dictionary(read_table(spark, tables_dir, "issue_fields"))
    return ops.exclude_fields(_fetches(spark, tables_dir), dictionary, list(excluded))


def changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.changed_keys(_fetches(spark, tables_dir))


def exclude_types(spark: SparkSession, tables_dir: str, excluded: tuple[str, ...] = ("Epic", "Évolution")) -> DataFrame:
    return ops.exclude_types(_fetches(spark, tables_dir), list(excluded))


def changed_since(spark: SparkSession, tables_dir: str, project: str = "OPS", cursor: str = "2025/03/01 08:15") -> DataFrame:
    return ops.changed_since(_fetches(spark, tables_dir), project, cursor)


def latest_issue_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = versions.issue_columns(_fetches(spark, tables_dir), versions.status_name(F.col("v")).alias("status"))
    latest = versions.latest_by_update(rows.select("issue_key", "fetch_id", "fetched_at", "updated_utc", "issue_id", "issue_type", "status"))
    return latest.select("issue_key", "fetch_id", "issue_id", "issue_type", "status", "updated_utc", "n_versions")


def _kept(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    rows = versions.issue_columns(_fetches(spark, tables_dir), versions.status_name(F.col("v")).alias("status"))
    runs = read_table(spark, tables_dir, "sync_runs")
    return versions.per_run(rows.select("run_id", "issue_key", "fetch_id", *cols), runs)


def issue_state_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    kept = _kept(spark, tables_dir, "issue_type", "status")
    state = versions.state_as_of(kept, F.lit(as_of).cast("timestamp_ntz"))
    return state.select("issue_key", "fetch_id", "run_id", "issue_type", "status")


def issue_versions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.version_history(_kept(spark, tables_dir, "issue_type", "updated_text"))


def type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.type_changes(_kept(spark, tables_dir, "issue_type"))


def unchanged_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.unchanged_refetches(_kept(spark, tables_dir, "project_key", "updated_text"))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = versions.issue_columns(_fetches(spark, tables_dir))
    return rows.groupBy("project_key").agg(F.max("updated_utc").alias("last_update"))


def format_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    hwm = high_water_mark(spark, tables_dir)
    return hwm.select("project_key", cursor_text(F.col("last_update")).alias("cursor_text"))


def to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _fetches(spark, tables_dir).where("is_object")
    texts = parsed.select(text_at(F.col("v"), "$.fields.updated").alias("input_text")).where("input_text is not null").distinct()
    return texts.select("input_text", to_utc_text(F.col("input_text")).alias("utc_text"))


def update_to_fetch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = versions.issue_columns(_fetches(spark, tables_dir)).dropDuplicates(["fetch_id"])
    lag = seconds_between(F.col("updated_utc"), F.col("fetched_at"))
    return (
        rows.where(F.col("updated_utc").isNotNull())
        .select("project_key", lag.alias("lag"))
        .groupBy("project_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("lag").alias("avg_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.min("lag").alias("min_lag_s"),
        )
    )



def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields_ops.field_fill_rates(_fetches(spark, tables_dir))


def unmapped_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields_ops.unmapped_fields(_fetches(spark, tables_dir), read_table(spark, tables_dir, "issue_fields"))


def _per_fetch(spark: SparkSession, tables_dir: str, need_key: bool, value: Column) -> DataFrame:
    """``fetch_id`` and ``value`` of the body, once per fetch; only these small columns are shuffled."""
    rows = _fetches(spark, tables_dir).where("valid" if need_key else "is_object")
    return rows.select("fetch_id", value.alias("s")).dropDuplicates(["fetch_id"])


def strip_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _per_fetch(spark, tables_dir, True, text_at(F.col("v"), "$.fields.summary"))
    return rows.select("fetch_id", F.col("s").alias("summary"), text_fns.strip_accents(F.col("s")).alias("stripped"))


def normalize_nested_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _per_fetch(spark, tables_dir, False, json_walk.timestamp_stats_udf()(F.col("body")))
    return rows.select("fetch_id", "s.n_converted", "s.n_unchanged", "s.updated_out")


def null_empty_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _per_fetch(spark, tables_dir, False, json_walk.empty_object_stats_udf()(F.col("body")))
    return rows.select("fetch_id", "s.n_nulled", "s.n_kept_empty")


def stringify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    render = json_walk.stringify_fields_udf(["labels", "customfield_10102"])(F.col("body"))
    return _per_fetch(spark, tables_dir, True, render).select(
        "fetch_id", F.col("s.labels_text").alias("labels_text"), F.col("s.customfield_10102_text").alias("progress_text")
    )


def changelog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.changelog_items(_fetches(spark, tables_dir))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.time_in_status(changelog.changelog_items(_fetches(spark, tables_dir)))


def reopened_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.reopened_issues(changelog.changelog_items(_fetches(spark, tables_dir)))


def top_changed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.top_changed_fields(changelog.changelog_items(_fetches(spark, tables_dir)))


def resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.resolution_time(backlog.latest_issues(_fetches(spark, tables_dir)))


def issues_created_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.issues_created_daily(backlog.latest_issues(_fetches(spark, tables_dir)))


def open_backlog_daily(
    spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 1, 6), last_day: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    return backlog.open_backlog_daily(backlog.latest_issues(_fetches(spark, tables_dir)), first_day, last_day)


def status_flow_daily(
    spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 1, 6), last_day: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    """Issues per project and workflow status at the end of every day, for a cumulative flow diagram."""
    parsed = _fetches(spark, tables_dir)
    return changelog.status_flow_daily(changelog.changelog_items(parsed), backlog.latest_issues(parsed), first_day, last_day)


def issue_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held each issue, and in which status, at any time since its creation."""
    parsed = _fetches(spark, tables_dir)
    return changelog.issue_periods(changelog.changelog_items(parsed), backlog.latest_issues(parsed), ("status", "assignee"))


def assignee_open_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.assignee_open_load(backlog.latest_issues(_fetches(spark, tables_dir)))


def overdue_issues(spark: SparkSession, tables_dir: str, reference_day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    return backlog.overdue_issues(backlog.latest_issues(_fetches(spark, tables_dir)), reference_day)


def delete_by_key(spark: SparkSession, tables_dir: str, cut: str = "2025-04-01 00:00:00") -> DataFrame:
    """Fetches of runs before the cut, minus the keys landed by runs from the cut on."""
    fetches = read_table(spark, tables_dir, "issue_fetches")
    runs = read_table(spark, tables_dir, "sync_runs").select("run_id", "started_at")
    with_run = fetches.select("fetch_id", "run_id", "issue_key").join(runs, "run_id")
    before = F.col("started_at") < F.lit(cut).cast("timestamp_ntz")
    target = with_run.where(before).select("fetch_id", "issue_key").dropDuplicates(["fetch_id"])
    keys = with_run.where(~before).select("issue_key")
    return incremental.delete_by_key(target, keys).select("fetch_id", "issue_key")


def union_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update-time column of every type table of the family, stacked (for the cursor).

    The family is materialised as one folder per type table (as the routing job writes it);
    each folder is then read as its own table and one shared column set is unioned by name.
    """
    parsed = _fetches(spark, tables_dir)
    type_tables = build_type_tables(read_table(spark, tables_dir, "issue_types"))
    rows = (
        parsed.where("valid")
        .select(
            "fetch_id",
            F.try_variant_get(F.col("v"), "$.fields.issuetype.name", "string").alias("type_name"),
            field_time(F.col("v"), "updated").alias("updated_utc"),
        )
        .dropDuplicates(["fetch_id"])
        .join(small_side(type_tables.select("type_name", "table_name")), "type_name")
    )
    family_dir = fresh_dir(spark, "family")
    rows.write.partitionBy("table_name").parquet(family_dir)
    names = [r["table_name"] for r in type_tables.select("table_name").collect()]
    tables_ = [spark.read.parquet(f"{family_dir}/table_name={n}") for n in names if _has_folder(spark, family_dir, n)]
    if not tables_:
        return rows.select("fetch_id", "type_name", "updated_utc").limit(0)
    return incremental.union_tables(tables_, ["fetch_id", "type_name", "updated_utc"])


def _has_folder(spark: SparkSession, root: str, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/table_name={table}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def sanitize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean column name of every field's display name (clashes are not resolved here)."""
    fields = read_table(spark, tables_dir, "issue_fields")
    return fields.select("field_id", "display_name", text_fns.clean_name(F.col("display_name")).alias("clean_name"))
