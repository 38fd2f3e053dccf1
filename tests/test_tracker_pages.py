"""The paged search source reads every issue once, in parallel page ranges."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lakesync.session import fresh_dir
from lakesync.sources.fetches import parse_bodies
from lakesync.sources.tracker_pages import IssuePages
from lakesync.sources.tracker_search import search_issues


def test_pages_are_read_in_parallel_ranges(spark):
    folder = fresh_dir(spark, "pages")
    os.makedirs(folder)
    # Search responses made up for the test: 23 issues, pages of 5.
    issues = [{"key": f"T-{i}", "id": str(1000 + i), "fields": {"issuetype": {"name": "Bug"}}} for i in range(23)]
    for start in range(0, 23, 5):
        with open(os.path.join(folder, f"page-{start}.json"), "w", encoding="utf-8") as fh:
            json.dump({"startAt": start, "issues": issues[start:start + 5]}, fh)
    spark.dataSource.register(IssuePages)
    df = (
        spark.read.format("issue_pages")
        .option("path", folder)
        .option("total", "23")
        .option("page_size", "5")
        .option("pages_per_partition", "2")
        .load()
    )
    assert df.rdd.getNumPartitions() == 3
    rows = parse_bodies(df).where("valid").select("page_start", "key").collect()
    assert sorted(r["key"] for r in rows) == sorted(i["key"] for i in issues)
    assert {r["page_start"] for r in rows} == {0, 5, 10, 15, 20}
    assert df.where(F.col("issue_key").isNull()).count() == 0
    os.rename(os.path.join(folder, "page-10.json"), os.path.join(folder, "page-x.json"))
    with pytest.raises(Exception, match="page-10.json"):
        df.collect()


def test_searches_send_project_and_cursor_and_read_all_pages(spark):
    # A tracker made up for the test: 250 issues in one project, few in another; it sends at most 40 at once.
    asked = spark.sparkContext.accumulator(0)

    def search(project, cursor, start, size):
        asked.add(1)
        sizes = {("A", None): 250, ("B", "2025/01/01 10:00"): 3, ("C", None): 0}
        total = sizes[project, cursor]  # any other search is an error
        return {"total": total, "issues": [{"key": f"{project}-{i}"} for i in range(start, min(start + min(size, 40), total))]}

    searches = spark.createDataFrame([("A", None), ("B", "2025/01/01 10:00"), ("C", None)], "project_key string, cursor_text string")
    rows = search_issues(searches, search).collect()
    assert sorted(json.loads(r["body"])["key"] for r in rows) == sorted([f"A-{i}" for i in range(250)] + [f"B-{i}" for i in range(3)])
    assert {r["page_start"] for r in rows if r["project_key"] == "A"} == {0, 100, 200}
    assert asked.value == 3 + 3 + 3 + 2 + 1

    def losing(project, cursor, start, size):
        return {"total": 250, "issues": [] if start >= 100 else [{"key": "A-1"}] * size}

    with pytest.raises(Exception, match="no issues from number"):
        search_issues(searches, losing).collect()
