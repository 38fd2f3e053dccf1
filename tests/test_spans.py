"""Looking back along histories, cut characters, and the stored cursors. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakesync.functions import json_walk
from lakesync.operators.spans import with_previous, with_running
from lakesync.plans.issue_sync import IssueFamily, store_run_cursors
from lakesync.session import fresh_dir
from lakesync.sinks import tables


@pytest.fixture(scope="module")
def history():
    """One key holds most rows; some values are null and some rows start at the same time."""
    rng, start = random.Random(3), dt.datetime(2025, 1, 30)
    rows = [("hot" if i % 5 else f"k{i % 7}", start + dt.timedelta(hours=rng.randrange(400)), i, rng.choice([None, 1, 2, 3, 9])) for i in range(600)]
    return sorted(rows, key=lambda r: (r[1], r[2]))


def test_previous_and_running_values_match_a_walk_over_the_rows(spark, history):
    df = spark.createDataFrame(history, "key string, at timestamp_ntz, id long, value int")
    order = ["at", "id"]
    previous = {r["id"]: r["before"] and (r["before"]["value"],) for r in with_previous(df, "key", "at", order, "value", "before").collect()}
    running = {r["id"]: (r["n"], r["top"]) for r in with_running(df, "key", "at", order, "value", "n", "top").collect()}
    last, seen = {}, {}
    for key, _, i, value in history:
        assert previous[i] == last.get(key)
        seen.setdefault(key, []).append(value)
        assert running[i] == (len(seen[key]), max((v for v in seen[key] if v is not None), default=None))
        last[key] = (value,)


def test_no_window_sees_all_rows_of_the_largest_key(spark, history):
    df = spark.createDataFrame(history, "key string, at timestamp_ntz, id long, value int")
    plan = with_previous(df, "key", "at", ["at", "id"], "value", "before")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and sum("_day" in w.split("], [")[-2] for w in windows) >= 1


def test_half_characters_do_not_stop_the_rewrites(spark):
    # Bodies made up for the test: a tracker cut an emoji in two.
    body = '{"key":"T-1","id":"1","fields":{"summary":"cut \\ud83d","updated":"\\udc00","labels":["whole \\ud83d\\ude00"]}}'
    df = spark.createDataFrame([(body,)], "body string")
    record = json_walk.issue_record_udf({}, [])(F.col("body"), F.lit(None).cast("string"))
    text = json_walk.stringify_fields_udf(["summary", "labels"])("body")
    row = df.select(record.alias("record"), text.alias("t"), json_walk.timestamp_stats_udf()("body").alias("s")).first()
    assert '"summary": "cut �"' in row["record"] and "whole 😀" in row["record"]
    assert row["t"]["summary_text"] == "cut �" and row["t"]["labels_text"] == "whole 😀" and row["s"]["updated_out"] == "�"


def test_storing_a_replayed_run_adds_no_second_cursor(spark):
    namespace = "cursors_test"
    tables.ensure_namespace(spark, namespace, fresh_dir(spark, namespace))
    family = IssueFamily(spark, namespace, [])
    schema = "run_id long, project_key string, run_no long, last_update timestamp_ntz"
    day = dt.datetime(2025, 2, 1)
    store_run_cursors(family, spark.createDataFrame([(1, "A", 1, None), (2, "A", 2, day)], schema))
    stored = store_run_cursors(family, spark.createDataFrame([(2, "A", 2, day), (3, "A", 3, day)], schema))
    assert sorted(map(tuple, stored.collect())) == [(1, "A", 1, None), (2, "A", 2, day), (3, "A", 3, day)]
