"""Searching an issue tracker by project and cursor, with the result pages read in parallel.

A search asks for one project's issues updated after a cursor, so the tracker never sends any others. It
is first asked how many there are; the pages are then dealt over the cluster, so a large project does not
keep one task busy with all its pages.

The connection is a function ``search(project, cursor, start, size)``, run on the executors. It returns the
tracker's response, ``{"total": n, "issues": [...]}``, with at most ``size`` issues from number ``start``
on. ``cursor`` is the tracker's local minute text, null to get all issues of the project.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 100
Search = Callable[[str, str | None, int, int], dict]


def search_issues(searches: DataFrame, search: Search, page_size: int = PAGE_SIZE, partitions: int | None = None) -> DataFrame:
    """``project_key, cursor_text, page_start, body`` of every issue found.

    ``searches`` has one row a search, with ``project_key`` and ``cursor_text``. A server may send
    smaller pages than asked for; the rest is then asked for as well. A page without issues before the
    announced number is reached fails the read, so none is lost.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(total=[int(search(p, c, 0, 1)["total"]) for p, c in _asked(rows)])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (project, cursor), first, total in zip(_asked(rows), rows["page_start"], rows["total"], strict=True):
                at, end, bodies = int(first), min(int(first) + page_size, int(total)), []
                while at < end:
                    issues = search(project, cursor, at, end - at).get("issues", [])
                    if not issues:
                        raise ValueError(f"{project}: no issues from number {at} on, but the search reports {total}")
                    bodies += [json.dumps(issue) for issue in issues]
                    at += len(issues)
                yield pd.DataFrame({"project_key": project, "cursor_text": cursor, "page_start": int(first), "body": bodies})

    asked = searches.select("project_key", "cursor_text")
    totals = asked.repartition(partitions or asked.sparkSession.sparkContext.defaultParallelism).mapInPandas(counted, "project_key string, cursor_text string, total long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(page_size).cast("long")))
    pages = totals.where("total > 0").select("*", starts.alias("page_start"))
    dealt = pages.repartition(partitions, "project_key", "page_start") if partitions else pages.repartition("project_key", "page_start")
    return dealt.mapInPandas(read, "project_key string, cursor_text string, page_start long, body string")


def _asked(rows: pd.DataFrame) -> list[tuple[str, str | None]]:
    return [(p, None if pd.isna(c) else c) for p, c in zip(rows["project_key"], rows["cursor_text"], strict=True)]
