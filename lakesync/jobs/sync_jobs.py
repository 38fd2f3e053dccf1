"""Issue family sync jobs over landed fetches: full load, run-by-run replay, typed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.timestamps import instant_to_utc_ntz, parse_utc_text, seconds_between
from lakesync.operators.naming import field_dictionary, issue_type_tables
from lakesync.plans.issue_sync import (
    KEY,
    IssueFamily,
    SyncSettings,
    apply_batch,
    batch_rows,
    change_feed,
    clean_records,
    field_mapping,
    route,
    store_run_cursors,
    winners,
)
from lakesync.operators.runs import cursor_history
from lakesync.session import fresh_dir, read_table
from lakesync.sinks import tables
from lakesync.sources.fetches import parse_bodies

# Sync runs applied together by the replay, per project (runs are grouped in run order).
REPLAY_BATCHES = 2


def _inputs(spark: SparkSession, tables_dir: str):
    fetches = read_table(spark, tables_dir, "issue_fetches")
    runs = read_table(spark, tables_dir, "sync_runs")
    dictionary = field_dictionary(read_table(spark, tables_dir, "issue_fields")).cache()
    type_tables = issue_type_tables(read_table(spark, tables_dir, "issue_types")).cache()
    return fetches, runs, dictionary, type_tables


def new_family(spark: SparkSession, project: str, type_tables: DataFrame, settings: SyncSettings) -> IssueFamily:
    label = "".join(ch for ch in project.lower() if ch.isalnum()) or "all"
    ns = f"issues_{label}_{uuid.uuid4().hex[:10]}"
    tables.ensure_namespace(spark, ns, fresh_dir(spark, ns))
    names = [
        r["table_name"]
        for r in type_tables.where(~F.col("type_name").isin(list(settings.excluded_types))).select("table_name").collect()
    ]
    return IssueFamily(spark, ns, sorted(names))


def cursor_column(dictionary: DataFrame, field_id: str = "updated") -> str:
    rows = dictionary.where(F.col("field_id") == field_id).select("column_name").collect()
    return rows[0]["column_name"] if rows else field_id


def utc_column(df: DataFrame, name: str) -> F.Column:
    """A family table's timestamp column as UTC ``timestamp_ntz``, whatever inference made of it."""
    if name not in df.columns:
        return F.lit(None).cast("timestamp_ntz")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return instant_to_utc_ntz(F.col(name))
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    return parse_utc_text(F.col(name).cast("string"))


def family_rows(family: IssueFamily, updated_col: str) -> DataFrame | None:
    parts = []
    for t in family.existing():
        df = family.spark.table(family.ident(t))
        parts.append(
            df.select(
                F.col("_project_key").alias("project_key"),
                F.lit(t).alias("table_name"),
                F.col(KEY).alias("issue_key"),
                F.col("id").cast("string").alias("issue_id"),
                utc_column(df, updated_col).alias("updated_utc"),
                F.col("_run_id").cast("long").alias("run_id"),
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_run(runs: DataFrame, project: str) -> DataFrame:
    """The project's first run in run order (started_at, run_id), as a one-row run table."""
    first = runs.where(F.col("project_key") == project).agg(F.min(F.struct("started_at", "run_id")).alias("f"))
    return runs.join(first.select(F.col("f.run_id").alias("run_id")), "run_id", "left_semi")


def sync_issues_full(
    spark: SparkSession,
    tables_dir: str,
    project: str = "OPS",
    excluded_types: tuple[str, ...] = ("Epic",),
    excluded_fields: tuple[str, ...] = ("Description",),
) -> DataFrame:
    """Full load of a project's first run into a new family; the published rows read back."""
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    settings = SyncSettings(project, excluded_types, excluded_fields)
    family = new_family(spark, project, type_tables, settings)
    apply_batch(family, fetches, first_run(runs, project), dictionary, type_tables, settings)
    out = family_rows(family, cursor_column(dictionary))
    return out.select("table_name", "issue_key", "issue_id", "updated_utc")


def replay_runs(
    spark: SparkSession,
    fetches: DataFrame,
    runs: DataFrame,
    dictionary: DataFrame,
    type_tables: DataFrame,
    settings: SyncSettings,
    batches: int = REPLAY_BATCHES,
) -> IssueFamily:
    """Full load from each project's first run, then every later run, in ``batches`` upserts.

    Runs are grouped by start time, in order, and failed runs are skipped. Since a batch only
    replaces a key's row by a newer one, grouping the runs into batches gives the same family as
    applying them one at a time.
    """
    family = new_family(spark, settings.project, type_tables, settings)
    usable = runs.where(F.col("status") != "failed").select("run_id", "project_key", "started_at")
    # First run of each project: an aggregation (partial, so a project with most of the runs
    # does not land in one task), not a window.
    firsts = usable.groupBy("project_key").agg(F.min(F.struct("started_at", "run_id")).alias("first")).select(
        F.col("first.run_id").alias("run_id")
    )
    first_runs = usable.join(firsts, "run_id", "left_semi")
    apply_batch(family, fetches, first_runs, dictionary, type_tables, settings)
    later = usable.join(firsts, "run_id", "left_anti")
    # Later runs are cut into ``batches`` equal spans of start time, in order.
    span = later.agg(F.min("started_at").alias("lo"), F.max("started_at").alias("hi")).collect()[0]
    if span["lo"] is None:
        return family
    width = max((span["hi"] - span["lo"]).total_seconds(), 1e-6) / batches
    offset = seconds_between(F.lit(span["lo"].isoformat(sep=" ")).cast("timestamp_ntz"), F.col("started_at"))
    numbered = later.withColumn("batch", F.least(F.floor(offset / width), F.lit(batches - 1)))
    for b in range(batches):
        chunk = numbered.where(F.col("batch") == b).drop("batch")
        apply_batch(family, fetches, chunk, dictionary, type_tables, settings)
    return family


def sync_issues_incremental(
    spark: SparkSession,
    tables_dir: str,
    excluded_types: tuple[str, ...] = ("Epic",),
    excluded_fields: tuple[str, ...] = ("Description",),
) -> DataFrame:
    """Every project's landed runs replayed in order; the final families read back.

    Tracker keys carry their project's prefix, so the projects share one set of type tables
    (with the project as a lineage column) and each batch serves all of them.
    """
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    settings = SyncSettings("*", excluded_types, excluded_fields)
    family = replay_runs(spark, fetches, runs, dictionary, type_tables, settings)
    rows = family_rows(family, cursor_column(dictionary))
    return rows.select("project_key", "table_name", "issue_key", "issue_id", "updated_utc", "run_id")


def cursor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landed run, then store and read back the cursor each succeeded run left."""
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    family = replay_runs(spark, fetches, runs, dictionary, type_tables, SyncSettings("*"))
    return store_run_cursors(family, cursor_history(parse_bodies(fetches), runs))


def issue_change_feed(spark: SparkSession, tables_dir: str, excluded_types: tuple[str, ...] = ("Epic",)) -> DataFrame:
    """What every sync run inserted, updated, moved or deleted in the issue tables."""
    fetches, runs, _, type_tables = _inputs(spark, tables_dir)
    return change_feed(fetches, runs.where(F.col("status") != "failed"), type_tables, excluded_types)


def schema_rows(schema: T.StructType, prefix: str = "") -> list[tuple[str, str, bool, int]]:
    """``(path, type, nullable, depth)`` of every field, nested ones included (``a.b``, ``a[].b``)."""
    out = []

    def walk(dtype: T.DataType, path: str, nullable: bool, depth: int) -> None:
        out.append((path, dtype.simpleString(), nullable, depth))
        inner = dtype
        suffix = ""
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
            suffix += "[]"
        if isinstance(inner, T.StructType):
            for f in inner.fields:
                walk(f.dataType, f"{path}{suffix}.{f.name}", f.nullable, depth + 1)

    for f in schema.fields:
        walk(f.dataType, prefix + f.name, f.nullable, 0)
    return out


def json_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema the JSON loader infers for one batch: the clean records of every issue's latest fetch.

    The records are landed once as JSON lines and typed by Spark's JSON inference (UTC
    timestamps, all-null members dropped); the result lists every field, nested ones included.
    """
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    settings = SyncSettings("*", excluded_types=(), excluded_fields=())
    routed = winners(batch_rows(fetches, runs)).withColumn("table_name", F.lit("all"))  # unknown types too
    folder = fresh_dir(spark, "infer-records")
    clean_records(routed, field_mapping(dictionary), settings).select("record").write.text(folder)
    schema = spark.read.options(**settings.json_options).json(folder).schema
    return spark.createDataFrame(schema_rows(schema), "column_path string, data_type string, nullable boolean, depth int")


def typed_issue_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of every issue's latest fetch into the type tables; their columns and row counts."""
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    settings = SyncSettings("*", excluded_types=(), excluded_fields=())
    family = new_family(spark, "typed", type_tables, settings)
    apply_batch(family, fetches, runs.where(F.col("status") != "failed"), dictionary, type_tables, settings)
    rows = []
    for t in family.existing():
        df = spark.table(family.ident(t))
        n = df.count()
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), n))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, n_rows bigint")


def family_schema_merge(spark: SparkSession, tables_dir: str, cut: str = "2025-04-01 00:00:00") -> DataFrame:
    """Schema changes when later runs are merged into tables loaded from earlier runs.

    Runs started before ``cut`` are loaded in full; the later runs are applied as one batch,
    whose inferred schema is merged into each touched table: new columns are added and
    conflicting types widened. One row per top-level column of each rewritten table, marked
    ``added``, ``widened`` or ``kept``.
    """
    fetches, runs, dictionary, type_tables = _inputs(spark, tables_dir)
    settings = SyncSettings("*")
    family = new_family(spark, "merge", type_tables, settings)
    usable = runs.where(F.col("status") != "failed")
    before = F.col("started_at") < F.lit(cut).cast("timestamp_ntz")
    apply_batch(family, fetches, usable.where(before), dictionary, type_tables, settings)
    result = apply_batch(family, fetches, usable.where(~before), dictionary, type_tables, settings)
    def change(old: str | None, new: str) -> str:
        return "added" if old is None else ("kept" if old == new else "widened")

    rows = [(t, c, old, new, change(old, new)) for t, c, old, new in result.schema_changes]
    return spark.createDataFrame(rows, "table_name string, column_name string, old_type string, new_type string, change string")
