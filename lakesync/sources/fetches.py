"""Landed issue search pages: parsing, validation and quarantine.

A sync run stores every issue of every search page as one row of ``issue_fetches``
(``fetch_id, run_id, page_start, fetched_at, issue_key, body``), with ``body`` the raw JSON
issue. Pages can be replayed (same ``fetch_id`` landed twice), returned out of order (the same
issue under two ids) or cut short (truncated JSON).

The body is parsed once per row into a Spark ``VARIANT`` (binary JSON) and every later lookup is
a cheap path access on that value, all on the JVM. Validity is decided without walking the whole
document: a variant cast to an empty struct succeeds only for objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions.timestamps import NOUMEA_OFFSET, parse_offset_timestamp

# Reasons recorded for rows set aside by validation.
REASON_NOT_JSON = "not_json"
REASON_NO_KEY = "no_key"
REASON_NO_TYPE = "no_type"

END_MARK = "~end~"

# Declared envelope of one landed issue: the members the sync relies on.
ENVELOPE_SCHEMA = (
    "struct<key:string,id:string,"
    "fields:struct<issuetype:struct<name:string>,project:struct<key:string>,updated:string>>"
)


def variant_at(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as a variant (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def json_kind(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: ``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``..."""
    return F.schema_of_variant(variant_at(v, path))


def text_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null (numbers are not turned into text)."""
    return F.when(json_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def is_object_at(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (``{}`` included)."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def parse_bodies(fetches: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``v`` (the parsed body), ``is_object``, ``key`` and ``valid`` to landed rows.

    ``valid`` means: the body is a JSON object whose ``key`` is a non-empty string. ``key`` is
    that string, exactly as given (case and blanks kept), or null. A member repeated inside one
    object keeps its last value, as common JSON readers do.
    """
    fetches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parse is produced by a one-element generator: filters on the parsed value cannot be
    # pushed below it, so Catalyst never copies the (costly) parse into a pushed-down filter.
    # The parser stops after the first value, so the body is read as the first element of an array
    # whose end must follow it: text after the object makes the row unusable.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit(f',"{END_MARK}"]')))
    whole = fetches.select("*", F.explode(F.array(wrapped)).alias("_whole"))
    ends = F.try_variant_get("_whole", "$[1]", "string") == END_MARK
    parsed = whole.withColumn("v", F.when(ends, variant_at(F.col("_whole"), "$[0]"))).drop("_whole")
    key = text_at(F.col("v"), "$.key")
    return (
        parsed.withColumn("is_object", F.coalesce(is_object_at(F.col("v")), F.lit(False)))
        .withColumn("key", F.when(F.col("is_object"), key))
        .withColumn("valid", F.col("is_object") & F.coalesce(F.length("key") > 0, F.lit(False)))
    )


def valid_issues(fetches: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object with a non-empty string key (``v`` and ``key`` added)."""
    return parse_bodies(fetches).where("valid")


def issue_id(v: Column) -> Column:
    """The body's ``id`` as text (numbers are written out)."""
    return F.try_variant_get(v, "$.id", "string")


def issue_type(v: Column) -> Column:
    """Raw (unsanitised) issue type name, ``fields.issuetype.name``."""
    return F.try_variant_get(v, "$.fields.issuetype.name", "string")


def project_key(v: Column) -> Column:
    return text_at(v, "$.fields.project.key")


def updated_text(v: Column) -> Column:
    return text_at(v, "$.fields.updated")


def field_time(v: Column, field: str, offset: str = NOUMEA_OFFSET) -> Column:
    """UTC time of ``fields.<field>`` when it is strict offset text (see timestamps module)."""
    return parse_offset_timestamp(text_at(v, f"$.fields.{field}"), offset)


def check_pages(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch_id: the parsed envelope and ``reason`` (null when usable).

    Usable: the body is a JSON object with a non-empty string key and an ``issuetype.name``.
    Otherwise ``reason`` is ``not_json``, ``no_key`` or ``no_type``. The envelope is read
    through :data:`ENVELOPE_SCHEMA`; values keep their text.
    """
    parsed = parse_bodies(fetches)
    env = F.try_variant_get(F.col("v"), "$", ENVELOPE_SCHEMA)
    has_type = env["fields"]["issuetype"]["name"].isNotNull()
    return parsed.select(
        "fetch_id",
        "run_id",
        F.when(~F.col("is_object"), F.lit(REASON_NOT_JSON))
        .when(~F.col("valid"), F.lit(REASON_NO_KEY))
        .when(~F.coalesce(has_type, F.lit(False)), F.lit(REASON_NO_TYPE))
        .alias("reason"),
        F.col("key").alias("issue_key"),
        env["id"].alias("issue_id"),
        env["fields"]["issuetype"]["name"].alias("issue_type"),
        text_at(F.col("v"), "$.fields.project.key").alias("project_key"),
        text_at(F.col("v"), "$.fields.updated").alias("updated_text"),
    ).dropDuplicates(["fetch_id"])


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(landed, quarantine)`` from :func:`check_pages` output (or its stored copy)."""
    landed = checked.where(F.col("reason").isNull()).select(
        "fetch_id", "run_id", "issue_key", "issue_id", "issue_type", "project_key", "updated_text"
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select("fetch_id", "run_id", "reason")
    return landed, quarantine


def land_issue_pages(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate landed rows; return ``(landed, quarantine)``, each with one row per fetch_id.

    Together they hold every distinct fetch_id exactly once (see :func:`check_pages`).
    """
    return split_checked(check_pages(fetches))


CHECKED_SCHEMA = (
    "fetch_id bigint, run_id bigint, reason string, issue_key string, issue_id string, issue_type string, "
    "project_key string, updated_text string"
)


def store_landing(checked: DataFrame, folder: str, batch: str) -> str:
    """Write a validated batch once, to ``<folder>/batch=<batch>``; return that path.

    A sync run lands its own batch (``batch`` = its run id); landing the same batch again
    replaces it and leaves the other batches alone. The batch is written by one job, without
    per-run partitioning, so a replay of many runs does not create a folder per run.
    """
    path = f"{folder}/batch={batch}"
    checked.select(*[c.split()[0] for c in CHECKED_SCHEMA.split(", ")]).write.mode("overwrite").parquet(path)
    return path


def read_stored_landing(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(landed, quarantine)`` from every batch stored by :func:`store_landing` under ``folder``."""
    return split_checked(spark.read.schema(CHECKED_SCHEMA).parquet(f"{folder}/batch=*"))
