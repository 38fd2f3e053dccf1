"""Field-level profiles of issue records: fill rates and fields missing from the dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.operators.issues import fields_map, with_object_fields
from lakesync.operators.lookup import small_side
from lakesync.operators.versions import latest_by_update
from lakesync.sources.fetches import field_time


def is_filled(value: Column) -> Column:
    """A JSON value is filled unless it is null, ``{}``, ``[]`` or the empty string."""
    empty_object = F.size(F.try_variant_get(value, "$", "map<string,variant>")) == 0
    empty_array = F.size(F.try_variant_get(value, "$", "array<variant>")) == 0
    empty_text = (F.schema_of_variant(value) == "STRING") & (F.try_variant_get(value, "$", "string") == "")
    blank = F.is_variant_null(value) | F.coalesce(empty_object | empty_array | empty_text, F.lit(False))
    return value.isNotNull() & ~blank


def member_flags(v: Column) -> Column:
    """``array<struct<name, non_null, filled>>`` over the members of ``fields``."""
    entries = F.map_entries(fields_map(v))
    return F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("name"),
            (~F.is_variant_null(e["value"])).alias("non_null"),
            is_filled(e["value"]).alias("filled"),
        ),
    )


def field_fill_rates(parsed: DataFrame) -> DataFrame:
    """``field_name, n_present, n_filled, fill_ratio`` over each issue's latest version."""
    rows = with_object_fields(parsed).select(
        F.col("key").alias("issue_key"),
        "fetch_id",
        "fetched_at",
        field_time(F.col("v"), "updated").alias("updated_utc"),
        member_flags(F.col("v")).alias("members"),
    )
    current = latest_by_update(rows)
    n_issues = current.select(F.count(F.lit(1))).scalar()
    per_field = (
        current.select("issue_key", F.explode("members").alias("m"))
        .groupBy(F.col("m.name").alias("field_name"))
        .agg(F.count(F.lit(1)).alias("n_present"), F.sum(F.col("m.filled").cast("long")).alias("n_filled"))
    )
    return per_field.select(
        "field_name", "n_present", "n_filled", (F.col("n_filled") / n_issues).cast("double").alias("fill_ratio")
    )


def unmapped_fields(parsed: DataFrame, fields: DataFrame) -> DataFrame:
    """Members of ``fields`` with no dictionary entry: ``field_name, n_fetches, n_non_null, first_seen``."""
    members = (
        with_object_fields(parsed)
        .select("fetch_id", "fetched_at", F.explode(member_flags(F.col("v"))).alias("m"))
        .select("fetch_id", "fetched_at", F.col("m.name").alias("field_name"), F.col("m.non_null").alias("non_null"))
        .dropDuplicates(["fetch_id", "field_name"])
    )
    known = small_side(fields.select(F.col("field_id").alias("field_name")))
    return (
        members.join(known, "field_name", "left_anti")
        .groupBy("field_name")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.sum(F.col("non_null").cast("long")).alias("n_non_null"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
