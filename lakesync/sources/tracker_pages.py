"""Reading an issue tracker's search results page by page, in parallel, as a Spark data source.

The search is split into page ranges, one input partition per range, so executors fetch pages
concurrently (the partition count caps the concurrency). Each row is one issue of one page:
``page_start, issue_key, body`` with ``body`` the issue's JSON text, ready for
:func:`lakesync.sources.fetches.parse_bodies` and the landing checks.

The transport is injected through options. ``transport=files`` reads exported pages,
``<path>/page-<start>.json``, each a search response ``{"startAt": n, "issues": [...]}``. A page
that is missing or empty before ``total`` is reached fails the read, so no issue is lost. Pages are requested in steps of the
page size the responses actually carry, so a server that caps pages does not make issues
disappear.

Register once per session with ``spark.dataSource.register(IssuePages)``, then
``spark.read.format("issue_pages").option("path", ...).option("total", n).load()``.
"""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "page_start int, issue_key string, body string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class IssuePages(DataSource):
    """Options: ``path``, ``total`` (issues the search reports), ``page_size`` (default 100),
    ``pages_per_partition`` (default 10), ``transport`` (``files``)."""

    @classmethod
    def name(cls) -> str:
        return "issue_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return IssuePagesReader(self.options)


class IssuePagesReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.total = int(options["total"])
        self.page_size = int(options.get("page_size", "100"))
        self.per_partition = int(options.get("pages_per_partition", "10"))
        if options.get("transport", "files") != "files":
            raise ValueError("only the files transport is available")

    def partitions(self):
        span = self.page_size * self.per_partition
        return [PageRange(start, min(start + span, self.total)) for start in range(0, self.total, span)] or [PageRange(0, 0)]

    def _page(self, start: int):
        name = os.path.join(self.path, f"page-{start}.json")
        with open(name, encoding="utf-8") as fh:
            return json.load(fh).get("issues", [])

    def read(self, partition: PageRange):
        start = partition.first
        while start < partition.last:
            issues = self._page(start)
            if not issues:
                raise ValueError(f"page {start} has no issues, but the search reports {self.total}")
            for issue in issues:
                key = issue.get("key") if isinstance(issue, dict) else None
                yield (start, key if isinstance(key, str) else None, json.dumps(issue, ensure_ascii=False))
            start += len(issues)
