"""Appends that add and relax columns, and the comparison of a copy with its source."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.operators.reconcile import compare_copy
from lakesync.operators.schema import decimals_to_float
from lakesync.plans.replicate import ReplicationFailed, append_schema
from lakesync.session import fresh_dir
from lakesync.sinks import tables
from lakesync.sinks.targets import FolderTarget


class _Source:
    def __init__(self, spark, held):
        self.spark, self.held = spark, held

    def catalog(self):
        return self.spark.createDataFrame([("shop", name) for name in self.held], "table_schema string, table_name string")

    def read_table(self, schema, table):
        return self.held[table]


def test_append_adds_and_relaxes_columns_and_a_failing_table_stays(spark):
    target = FolderTarget(spark, fresh_dir(spark, "append"))
    held = spark.createDataFrame([(1, "a", "x")], "id int, Label string, old string")
    required = T.StructType([T.StructField(f.name, f.dataType, False) for f in held.schema.fields])
    for name in ("good", "bad"):
        target.write(held, "ods_shop", name)
        target.set_schema("ods_shop", name, required)
    rows = spark.createDataFrame([("b", 2, 0.5), ("c", 3, None)], "label string, ID int, extra double")
    broken = rows.withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("unreadable")).cast("int")).otherwise(F.col("id")))
    with pytest.raises(ReplicationFailed) as failure:
        append_schema(spark, _Source(spark, {"good": rows, "bad": broken, "not copied yet": rows}), target, "shop")
    assert failure.value.failed == ["bad"]
    assert sorted(map(tuple, target.read("ods_shop", "good").collect())) == [(1, "a", "x", None), (2, "b", None, 0.5), (3, "c", None, None)]
    assert [(f.name, f.nullable) for f in target.schema("ods_shop", "good").fields] == [("id", False), ("Label", False), ("old", True), ("extra", True)]
    assert target.schema("ods_shop", "bad") == required and target.read("ods_shop", "bad").count() == 1


def test_catalog_tables_relax_required_columns(spark):
    tables.ensure_namespace(spark, "relaxing")
    ident = tables.table_id("relaxing", "orders")
    tables.write_direct(spark.createDataFrame([(1, "a")], "id int, `it's` string"), ident)
    tables.require_columns(spark, ident, ["id", "it's"])
    tables.append_evolve(spark.createDataFrame([(2, "b")], "id int, `it's` string"), ident)
    assert tables.required_columns(spark, ident) == ["id", "it's"]
    tables.append_evolve(spark.createDataFrame([(3,)], "id int"), ident)
    assert tables.required_columns(spark, ident) == ["id"]


def test_copies_are_compared_exactly_and_without_a_key(spark):
    schema = "n decimal(10,0), wide decimal(38,18), word string, tags map<string,string>, parts array<decimal(5,2)>"
    row = (Decimal(16777217), Decimal("0.1"), "a", {"k": "v", "b": None}, [Decimal("1.10"), None])
    even = (Decimal(16777216), Decimal("0.5"), "a", {"k": "v", "b": None}, [Decimal("1.10"), None])
    source = spark.createDataFrame([row, row, even, (None,) * 5, (None,) * 5], schema)

    def compared(copy):
        return [tuple(r) for r in compare_copy(source, copy).collect()]

    copy = decimals_to_float(source)
    assert compared(copy) == [("n", 5, 2, 2), ("wide", 5, 2, 2), ("word", 5, 2, 0), ("tags", 5, 2, 0), ("parts", 5, 2, 0)]
    assert compared(copy.where("wide IS NULL OR wide != 0.5")) == [("n", 5, 2, 3), ("wide", 5, 2, 3), ("word", 5, 2, 1), ("tags", 5, 2, 1), ("parts", 5, 2, 1)]
    assert [r[1:] for r in compare_copy(source.limit(0), copy.limit(0)).collect()] == [(0, 0, 0)] * 5
