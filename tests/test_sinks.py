"""Published tables stay readable through failed writes; appends match columns by name."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.jobs.sync_jobs import schema_rows
from lakesync.session import fresh_dir
from lakesync.sinks import tables


def _namespace(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, ns, fresh_dir(spark, ns))
    return ns


def test_failed_publish_keeps_previous_content(spark):
    ident = tables.table_id(_namespace(spark), "ledger")
    first = tables.publish(spark.range(3).withColumn("v", F.lit("old")), ident, fresh_dir(spark, "stage"))
    tables.verify_write(spark, first)
    broken = spark.range(5).withColumn("v", F.when(F.col("id") == 4, F.raise_error(F.lit("source went away"))).otherwise("new"))
    with pytest.raises(Exception):
        tables.publish(broken, ident, fresh_dir(spark, "stage"))
    assert sorted(r["v"] for r in spark.table(ident).collect()) == ["old", "old", "old"]
    assert tables.table_version(spark, ident) == first.version_after


def test_append_evolve_matches_by_name_and_adds_columns(spark):
    ident = tables.table_id(_namespace(spark), "t")
    tables.verify_write(spark, tables.write_direct(spark.createDataFrame([(1, "a")], "id bigint, code string"), ident))
    batch = spark.createDataFrame([("lbl", "b", 2)], "label string, code string, id bigint")
    result = tables.append_evolve(batch, ident)
    tables.verify_write(spark, result)
    rows = sorted(tuple(r) for r in spark.table(ident).select("id", "code", "label").collect())
    assert rows == [(1, "a", None), (2, "b", "lbl")]


def test_silent_write_is_caught(spark):
    ident = tables.table_id(_namespace(spark), "t")
    result = tables.write_direct(spark.range(4), ident)
    claimed = tables.WriteResult(ident, "overwrite", 5, result.version_before, result.version_after)
    with pytest.raises(tables.WriteNotVerified):
        tables.verify_write(spark, claimed)


def test_schema_rows_lists_nested_paths():
    schema = T.StructType(
        [
            T.StructField("Etat", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("Composants", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
            T.StructField("id", T.StringType()),
        ]
    )
    assert [(p, t) for p, t, _, _ in schema_rows(schema)] == [
        ("Etat", "struct<name:string>"),
        ("Etat.name", "string"),
        ("Composants", "array<struct<name:string>>"),
        ("Composants[].name", "string"),
        ("id", "string"),
    ]
