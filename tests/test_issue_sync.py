"""Issue family sync: full load, incremental upsert across type tables, replay, schema merge."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lakesync.operators.schema_merge import conform_frame, merge_structs
from lakesync.plans.issue_sync import IssueFamily
from lakesync.sinks import tables
from lakesync.session import fresh_dir


def _body(key, type_name, updated_utc: str, extra=None):
    """An issue as the tracker returns it; every value here is made up for the test."""
    t = dt.datetime.fromisoformat(updated_utc) + dt.timedelta(hours=11)
    fields = {
        "issuetype": {"name": type_name},
        "project": {"key": "P"},
        "summary": f"résumé {key}",
        "updated": t.strftime("%Y-%m-%dT%H:%M:%S.") + "000+1100",
        "priority": {},
    }
    fields.update(extra or {})
    return json.dumps({"key": key, "id": key[2:], "self": "x", "fields": fields, "changelog": {"histories": []}})


RUN1 = [
    ("P-1", "Bug", "2024-01-10 09:00:00"),
    ("P-2", "Bug", "2024-01-10 09:10:00"),
    ("P-3", "Bug", "2024-01-10 09:20:00"),
    ("P-4", "Tâche", "2024-01-10 10:05:30"),
    ("P-5", "Tâche", "2024-01-10 09:30:00"),
    ("P-6", "Tâche", "2024-01-10 09:40:00"),
]
RUN2 = [
    ("P-2", "Bug", "2024-01-10 11:00:00", None),
    ("P-3", "Tâche", "2024-01-10 11:01:00", None),
    ("P-4", "Tâche", "2024-01-10 10:05:30", None),
    ("P-5", "Epic", "2024-01-10 11:02:00", None),
    ("P-7", "Bug", "2024-01-10 11:03:00", {"customfield_1": {"value": "new"}}),
]


def _family(spark, type_tables, settings):
    ns = f"fam_{uuid.uuid4().hex[:8]}"
    tables.ensure_namespace(spark, ns, fresh_dir(spark, ns))
    names = [r[0] for r in type_tables.where(~F.col("type_name").isin(list(settings.excluded_types))).select("table_name").collect()]
    return IssueFamily(spark, ns, sorted(names))


def _contents(family):
    out = {}
    for t in family.existing():
        for r in family.spark.table(family.ident(t)).collect():
            out[r["jira"]] = (t, r["Mise_a_jour"], r["_run_id"])
    return out


def test_schema_merge_widens_types_and_writes_shape_conflicts_as_text(spark):
    old = T.StructType([T.StructField("a", T.LongType()), T.StructField("s", T.StructType([T.StructField("x", T.LongType())]))])
    new = T.StructType(
        [T.StructField("a", T.DoubleType()), T.StructField("s", T.StructType([T.StructField("y", T.StringType())])),
         T.StructField("b", T.StringType())]
    )
    merged = merge_structs(old, new)
    assert merged.simpleString() == "struct<a:double,s:struct<x:bigint,y:string>,b:string>"
    df = spark.createDataFrame([(1, (2,))], old)
    assert conform_frame(df, merged).collect()[0].asDict(recursive=True) == {"a": 1.0, "s": {"x": 2, "y": None}, "b": None}
    shapes = merge_structs(old, T.StructType([T.StructField("s", T.StringType())]))
    assert conform_frame(df, shapes).collect()[0]["s"] == '{"x":2}'
    text = merge_structs(T.StructType([T.StructField("a", T.LongType())]), T.StructType([T.StructField("a", T.StringType())]))
    assert text["a"].dataType == T.StringType()


def _step(spark, run, key, extra=None, tail=""):
    """One fetch of one run, an hour after the run before it."""
    at = dt.datetime(2024, 2, 1, run)
    body = _body(key, "Bug", f"2024-02-01 {run:02d}:00:00", extra) + tail
    fetches = spark.createDataFrame([(run * 10, run, 0, at, key, body)], "fetch_id bigint, run_id bigint, page_start int, fetched_at timestamp_ntz, issue_key string, body string")
    return fetches, spark.createDataFrame([(run, "P", at, "succeeded")], "run_id bigint, project_key string, started_at timestamp_ntz, status string")
