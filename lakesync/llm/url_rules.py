"""Judge URLs by allow and block rules kept as a memory-mapped, sorted array of 64-bit digests.

A rule is a host and a path prefix; it fits the host and all its subdomains where the URL's path
starts with that prefix, and the longest fitting rule wins. All (host suffix, path prefix) pairs
that a rule could match are hashed, looked up by binary search, and confirmed on the stored
string, so a digest collision never decides. A URL that no rule fits is allowed.

A null URL, or one without ``://``, has an empty host and path. Repeated rows get one result each.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"


class DigestRules:
    """Sorted digests, and the rule strings they stand for, in files that tasks map into memory."""

    def __init__(self, folder: str, prefix: str):
        def load(part: str) -> np.ndarray:
            return np.load(os.path.join(folder, f"{prefix}-{part}.npy"), mmap_mode="r")

        self.keys, self.ends, self.text, self.blocked, self.path_sizes = map(load, PARTS)

    def rule(self, i: int) -> str:
        return self.text[self.ends[i] : self.ends[i + 1]].tobytes().decode()

    def longest(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The winning rule and verdict of each URL."""
        candidates, owner = [], []
        for n, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            starts = [path[:size] for size in self.path_sizes if size <= len(path)]
            while host:
                candidates += [host + start for start in starts]
                owner += [n] * len(starts)
                host = host.partition(".")[2]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, digests)
        best: list[str | None] = [None] * len(hosts)
        verdicts = [DEFAULT_VERDICT] * len(hosts)
        for c in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == digests) if len(self.keys) else []):
            i, n = int(at[c]), owner[c]
            while i < len(self.keys) and self.keys[i] == digests[c]:  # rules with equal digests stand side by side
                if self.rule(i) == candidates[c] and len(candidates[c]) > len(best[n] or ""):
                    best[n], verdicts[n] = candidates[c], "block" if self.blocked[i] else "allow"
                i += 1
        return best, verdicts


PARTS = ("keys", "ends", "text", "blocked", "path_sizes")


def publish_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> str:
    """Write (verdict, host, path) rules as sorted arrays and hand the files to every executor."""
    unique = {host.lower() + path: (verdict, path) for verdict, host, path in rules}
    ordered = sorted(unique, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
    encoded = [rule.encode() for rule in ordered]
    arrays = {
        "keys": np.array([xxhash.xxh64_intdigest(rule) for rule in ordered], np.uint64),
        "ends": np.cumsum([0, *map(len, encoded)], dtype=np.int64),
        "text": np.frombuffer(b"".join(encoded) or b"\0", np.uint8),
        "blocked": np.array([unique[rule][0] == "block" for rule in ordered], bool),
        "path_sizes": np.unique(np.array([len(path) for _, path in unique.values()], np.int64)),
    }
    prefix = f"url-rules-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp(prefix="url-rules-")  # the driver serves these files; tasks read their own copies
    for part, values in arrays.items():
        path = os.path.join(folder, f"{prefix}-{part}.npy")
        np.save(path, values)
        spark.sparkContext.addFile(path)
    return prefix


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://`` up to ``/``, ``?`` or ``#``, in lower case) and path (up to ``?`` or ``#``)."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """For each row: host, path, the rule that decided (null: none) and the verdict."""
    prefix = publish_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        best, verdicts = DigestRules(SparkFiles.getRootDirectory(), prefix).longest(host.tolist(), path.tolist())
        return pd.DataFrame({"rule": pd.Series(best, dtype=object), "verdict": verdicts})

    host, path = url_host_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn("found", judge("host", "path"))
    return judged.select("page_id", "host", "path", "found.rule", "found.verdict")
