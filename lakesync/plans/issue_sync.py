"""Issue family sync: one typed warehouse table per issue type, kept current by upserts.

A *family* is the set of tables of one tracker project, one per issue type, sharing the key
column ``jira``. Two operations:

* **full load** (no stored cursor): every table of the family is replaced by the issues of
  the batch now of its type; a type with no issue gets an empty table;
* **incremental** (a stored cursor): every key fetched by the batch is deleted from *every*
  table of the family, so an issue that changed type leaves its old table, and each fetched
  issue is inserted into the table of its current type. New fields are added, types widened.

A batch may hold many sync runs. The winner of a key is its row from the latest run
(started_at, run_id), largest fetch_id within the run, and a winner replaces the family's row
only when it is newer, so applying runs in any grouping, or replaying one, gives the same
family. Steps per batch:

1. pick winners (partial aggregation: a key fetched by every run collapses map-side);
2. route each winner by its raw type name; excluded and unknown types are deleted only;
3. rewrite each winner as a clean flat record (envelope flattened, +1100 timestamps to UTC at
   any depth, fields renamed through the field dictionary, excluded fields dropped, empty
   objects nulled) and land the records once, as JSON lines, one folder per table;
4. type each table's records with Spark's JSON inference and merge with the table's schema;
5. publish each touched table whole to a fresh folder, then repoint its name;
6. store the cursor last, so a crash anywhere before it makes the next run redo the batch.

Tables carry lineage columns ``_project_key``, ``_run_id``, ``_run_started_us`` (run start,
microseconds since the epoch, UTC) and ``_fetch_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions import json_walk
from lakesync.functions.timestamps import NOUMEA_OFFSET, epoch_micros, ntz_from_micros
from lakesync.operators.lookup import small_side
from lakesync.operators.schema_merge import conform_frame, merge_structs
from lakesync.operators.spans import with_previous
from lakesync.session import fresh_dir
from lakesync.sinks import tables
from lakesync.sinks.tables import table_id
from lakesync.sources.fetches import field_time, issue_type, parse_bodies

KEY = "jira"
LINEAGE = ("_project_key", "_run_id", "_run_started_us", "_fetch_id")
CURSOR_TABLE = "_sync_cursor"
KEY_INDEX_TABLE = "_sync_keys"
RUN_CURSOR_TABLE = "_sync_run_cursors"
# JSON text written for typed timestamps, and the zone it is in.
RECORD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass
class SyncSettings:
    """What to sync and how: project, skipped types (raw names), dropped fields (renamed names)."""

    project: str
    excluded_types: tuple[str, ...] = ("Epic",)
    excluded_fields: tuple[str, ...] = ("Description",)
    offset: str = NOUMEA_OFFSET
    json_options: dict = field(
        default_factory=lambda: {
            "timestampFormat": RECORD_TIMESTAMP_FORMAT,
            "inferTimestamp": "true",
            "timeZone": "UTC",
            "dropFieldIfAllNull": "true",
            "prefersDecimal": "false",
        }
    )


@dataclass
class IssueFamily:
    """The tables of one project's family, in one warehouse namespace."""

    spark: SparkSession
    namespace: str
    table_names: list[str]

    def ident(self, table: str) -> str:
        return table_id(self.namespace, table)

    def existing(self) -> list[str]:
        return [t for t in self.table_names if tables.exists(self.spark, self.ident(t))]

    def rows(self) -> DataFrame | None:
        """``jira, table_name`` + lineage of every key the family has applied (its key index).

        ``table_name`` is null for a key whose latest fetch was of an excluded or unknown type.
        The index is rewritten with each batch, so finding where a key lives never scans the
        type tables themselves.
        """
        ident = self.ident(KEY_INDEX_TABLE)
        return self.spark.table(ident) if tables.exists(self.spark, ident) else None

    def cursor(self) -> DataFrame | None:
        """``project_key, last_update, run_started_us, run_id``: one row per synced project."""
        ident = self.ident(CURSOR_TABLE)
        return self.spark.table(ident) if tables.exists(self.spark, ident) else None


def run_position() -> F.Column:
    """Order of a key's rows across runs: run start, run id, then fetch id."""
    return F.struct("_run_started_us", "_run_id", "_fetch_id")


def batch_rows(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid landed rows of the batch's runs, with their run: the columns a batch needs.

    Rows are restricted to the batch's runs before any body is parsed.
    """
    meta = runs.select(
        F.col("run_id"),
        F.col("project_key").alias("_project_key"),
        epoch_micros(F.col("started_at")).alias("_run_started_us"),
    )
    in_batch = fetches.join(small_side(meta), "run_id")
    v = F.col("v")
    return parse_bodies(in_batch).where("valid").select(
        F.col("key").alias(KEY),
        F.col("run_id").alias("_run_id"),
        F.col("fetch_id").alias("_fetch_id"),
        issue_type(v).alias("type_name"),
        field_time(v, "updated").alias("updated_utc"),
        "body",
        "_project_key",
        "_run_started_us",
    )


def winners(rows: DataFrame) -> DataFrame:
    """One row per key: its row from the latest run, largest fetch_id within that run."""
    best = F.max(F.struct("_run_started_us", "_run_id", "_fetch_id", "_project_key", "type_name", "body")).alias("w")
    return rows.groupBy(KEY).agg(best, F.max("updated_utc").alias("updated_utc")).select(KEY, "w.*", "updated_utc")


def route(win: DataFrame, type_tables: DataFrame, excluded_types: tuple[str, ...]) -> DataFrame:
    """Add ``table_name``: the table of the winner's raw type; null for excluded or unknown types."""
    names = type_tables.select("type_name", "table_name").where(~F.col("type_name").isin(list(excluded_types)))
    return win.join(small_side(names), "type_name", "left")


def field_mapping(dictionary: DataFrame) -> dict[str, str]:
    """The field dictionary (one row per field the tracker defines) for the record walker."""
    return {r["field_id"]: r["column_name"] for r in dictionary.select("field_id", "column_name").collect()}


def clean_records(routed: DataFrame, mapping: dict[str, str], settings: SyncSettings) -> DataFrame:
    """``table_name, record``: JSON text of each routed winner, with lineage members added."""
    to_json = json_walk.issue_record_udf(mapping, list(settings.excluded_fields), settings.offset)
    lineage = F.to_json(F.struct(*LINEAGE))
    records = routed.where(F.col("table_name").isNotNull()).select(KEY, "table_name", to_json(F.col("body"), lineage).alias("record"))
    # Its key leaves every table, so an issue that yields no record must stop the batch.
    missing = F.raise_error(F.concat(F.lit("no record for issue "), F.col(KEY))).cast("string")
    return records.select("table_name", F.when(F.col("record").isNull(), missing).otherwise(F.col("record")).alias("record"))


@dataclass
class BatchResult:
    tables_written: list[str]
    rows_written: int
    keys_applied: int
    schema_changes: list[tuple[str, str, str | None, str]]


def apply_batch(
    family: IssueFamily,
    fetches: DataFrame,
    runs: DataFrame,
    dictionary: DataFrame,
    type_tables: DataFrame,
    settings: SyncSettings,
) -> BatchResult:
    """Apply the landed rows of ``runs`` (one or many sync runs) to ``family``.

    With no stored cursor this is a full load; otherwise an upsert. See the module docstring.
    A family may hold several projects whose keys never collide (tracker keys carry the project
    prefix); each project then has its own cursor row.

    All touched tables of a batch are rewritten by one Spark job into one fresh folder,
    partitioned by table; each table name is then repointed to its partition, selecting the
    columns that table actually has. Untouched tables keep pointing to their earlier folder.
    """
    spark = family.spark
    full = family.cursor() is None
    win = route(winners(batch_rows(fetches, runs)), type_tables, settings.excluded_types)
    existing = family.existing()
    index = None if full else family.rows()
    if index is not None:
        current = index.groupBy(KEY).agg(F.max(run_position()).alias("cur"))
        win = win.join(current, KEY, "left").withColumn("newer", F.col("cur").isNull() | (run_position() > F.col("cur")))
        win = win.withColumn("body", F.when(F.col("newer"), F.col("body")))
    else:
        win = win.withColumn("newer", F.lit(True))
    # Land the batch's winners once (a written table cuts the lineage): their keys are deleted
    # everywhere, their clean records inserted by type. Key reads skip the body column.
    keys_dir = fresh_dir(spark, "sync-keys")
    win.select(KEY, "table_name", *LINEAGE, "updated_utc", "body", "newer").write.parquet(keys_dir)
    fetched = spark.read.parquet(keys_dir)
    landed = fetched.where("newer").drop("newer")
    keys = landed.drop("body")
    records_dir = fresh_dir(spark, "sync-records")
    clean_records(landed, field_mapping(dictionary), settings).write.partitionBy("table_name").text(records_dir)
    with_rows = {r["table_name"] for r in keys.where(F.col("table_name").isNotNull()).select("table_name").distinct().collect()}
    inserts = spark.read.options(**settings.json_options).json(records_dir) if with_rows else None
    if full:
        touched = list(family.table_names)
    else:
        hit = set()
        if index is not None:
            hit = {
                r["table_name"]
                for r in index.join(keys.select(KEY), KEY, "left_semi").where(F.col("table_name").isNotNull())
                .select("table_name").distinct().collect()
            }
        touched = [t for t in family.table_names if t in hit or t in with_rows]
    previous = {t: spark.table(family.ident(t)) for t in touched if t in existing and not full}
    # One schema for the batch folder: every touched table's columns, plus the new records'.
    schema = T.StructType([])
    for df in previous.values():
        schema = merge_structs(schema, df.schema)
    if inserts is not None:
        schema = merge_structs(schema, T.StructType([f for f in inserts.schema.fields if f.name != "table_name"]))
    if not schema.fields:
        schema = _minimal_schema()
    parts = [conform_frame(df.join(keys.select(KEY), KEY, "left_anti"), schema).withColumn("table_name", F.lit(t)) for t, df in previous.items()]
    if inserts is not None:
        with_table = T.StructType(schema.fields + [T.StructField("table_name", T.StringType())])
        parts.append(conform_frame(inserts, with_table))
    batch_dir = fresh_dir(spark, "sync-tables")
    if parts:
        combined = reduce(DataFrame.unionByName, parts).where(F.col("table_name").isin(touched))
        obs_df, obs = tables._observed(combined)
        obs_df.write.partitionBy("table_name").parquet(batch_dir)
        sent = tables._row_count(obs)
        stats = _table_stats(spark.read.parquet(batch_dir), schema)
    else:
        sent, stats = 0, {}
    changes = _schema_changes(previous, stats, schema)
    if sum(n for n, _ in stats.values()) != sent:
        raise tables.WriteNotVerified(f"{family.namespace}: batch folder holds other rows than sent")
    for t in touched:
        n, cols = stats.get(t, (0, []))
        earlier = previous[t].columns if t in previous else []  # a column stays when its last value goes
        columns = [c for c in schema.fieldNames() if c in cols or c in earlier] or [c for c in (KEY, "id", *LINEAGE) if c in schema.fieldNames()]
        select = ", ".join(tables.quote(c) for c in columns)
        where = f"WHERE table_name = '{t}'" if parts else "WHERE false"
        source = f"parquet.`{batch_dir}`" if parts else "(SELECT * FROM VALUES (1) AS x(table_name)) AS empty"
        ident = family.ident(t)
        before = tables.table_version(spark, ident)
        if parts:
            spark.sql(f"CREATE OR REPLACE VIEW {ident} AS SELECT {select} FROM {source} {where}")
        else:
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {tables.quote(f.name)}" for f in _minimal_schema().fields)
            spark.sql(f"CREATE OR REPLACE VIEW {ident} AS SELECT {empty} WHERE false")
        result = tables.WriteResult(ident, "overwrite", n, before, tables._stamp(spark, ident, view=True), rows_checked=True)
        tables.verify_write(spark, result)
    # Keys whose latest fetch went to no table stay in the index with a null table, so an older
    # fetch replayed later cannot bring them back.
    new_index = keys.select(KEY, "table_name", *LINEAGE)
    if index is not None:
        new_index = index.join(keys.select(KEY), KEY, "left_anti").unionByName(new_index)
    tables.publish(new_index, family.ident(KEY_INDEX_TABLE), fresh_dir(spark, "sync-index"))
    # From all rows of the batch: after a crash before this line, none of them is newer any more.
    cursor_df = _next_cursor(family, fetched)
    tables.publish(cursor_df, family.ident(CURSOR_TABLE), fresh_dir(spark, "sync-cursor"))
    return BatchResult(touched, sent, keys.count(), changes)


def _minimal_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(KEY, T.StringType()), T.StructField("id", T.StringType())]
        + [T.StructField(c, T.StringType() if c == "_project_key" else T.LongType()) for c in LINEAGE]
    )


def _table_stats(written: DataFrame, schema: T.StructType) -> dict[str, tuple[int, list[str]]]:
    """Per table of a batch folder: rows, and the columns holding a value in at least one row."""
    names = [f.name for f in schema.fields]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{n}`")).alias(f"__nn{i}") for i, n in enumerate(names)]
    out = {}
    for r in written.groupBy("table_name").agg(*aggs).collect():
        keep = [n for i, n in enumerate(names) if r[f"__nn{i}"] > 0 or n in (KEY, "id", *LINEAGE)]
        out[r["table_name"]] = (int(r["__rows"]), keep)
    return out


def _schema_changes(previous: dict, stats: dict, schema: T.StructType) -> list[tuple[str, str, str | None, str]]:
    """``(table, column, old type, new type)`` for every top-level column of each table the batch
    rewrote (old type None: added by the batch). A table's columns are those holding a value
    (see :func:`_table_stats`)."""
    out = []
    for t, (_, cols) in stats.items():
        if t not in previous:
            continue
        old = {f.name: f.dataType for f in previous[t].schema.fields}
        for name in cols:
            new_type = schema[name].dataType
            out.append((t, name, old[name].simpleString() if name in old else None, new_type.simpleString()))
    return out


def _next_cursor(family: IssueFamily, keys: DataFrame) -> DataFrame:
    """Per project: latest update time seen and latest run applied, merged with the stored rows.

    The cursor table holds one row per project; it is small and rewritten whole, last.
    """
    batch = keys.groupBy(F.col("_project_key").alias("project_key")).agg(
        F.max("updated_utc").alias("last_update"),
        F.max(F.struct("_run_started_us", "_run_id")).alias("pos"),
    ).select("project_key", "last_update", F.col("pos._run_started_us").alias("run_started_us"), F.col("pos._run_id").alias("run_id"))
    ident = family.ident(CURSOR_TABLE)
    if tables.exists(family.spark, ident):
        batch = batch.unionByName(family.spark.table(ident))
    return batch.groupBy("project_key").agg(
        F.max("last_update").alias("last_update"),
        F.max(F.struct("run_started_us", "run_id")).alias("pos"),
    ).select("project_key", "last_update", "pos.run_started_us", "pos.run_id")


def store_run_cursors(family: IssueFamily, cursors: DataFrame) -> DataFrame:
    """Add one cursor a run to the family's history and return it as stored.

    Call it once the runs' tables are published. A run stored before is replaced, so storing it again
    adds no second row.
    """
    ident = family.ident(RUN_CURSOR_TABLE)
    if tables.exists(family.spark, ident):
        held = family.spark.table(ident)
        cursors = held.join(cursors.select("run_id"), "run_id", "left_anti").select(held.columns).unionByName(cursors)
    tables.publish(cursors, ident, fresh_dir(family.spark, "sync-run-cursors"))
    return family.spark.table(ident)


def change_feed(fetches: DataFrame, runs: DataFrame, type_tables: DataFrame, excluded_types: tuple[str, ...]) -> DataFrame:
    """What every run changed in the issue tables, one row per run and key.

    Columns: run_id, issue_key, project_key, change (``insert``, ``delete``, ``move`` or ``update``),
    from_table, to_table, fetch_id. Applied in run order, the rows give the tables of the sync. A key
    that was in no table before and is in none afterwards has no row.
    """
    rows = batch_rows(fetches, runs).groupBy("_run_id", KEY).agg(F.max(F.struct("_fetch_id", "type_name", "_project_key", "_run_started_us")).alias("w"))
    routed = route(rows.select("_run_id", KEY, "w.*"), type_tables, excluded_types)
    dated = routed.withColumn("_started", ntz_from_micros(F.col("_run_started_us")))
    told = with_previous(dated, KEY, "_started", ["_started", "_run_id"], "table_name", "before")
    came, went = F.col("table_name"), F.col("before.table_name")
    change = F.when(went.isNull(), "insert").when(came.isNull(), "delete").when(went != came, "move").otherwise("update")
    return told.where(came.isNotNull() | went.isNotNull()).select(
        F.col("_run_id").alias("run_id"),
        F.col(KEY).alias("issue_key"),
        F.col("_project_key").alias("project_key"),
        change.alias("change"),
        went.alias("from_table"),
        came.alias("to_table"),
        F.col("_fetch_id").alias("fetch_id"),
    )
