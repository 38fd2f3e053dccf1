"""Building blocks of the incremental sync: cursor union, key deletion, staged append.

The warehouse tables of an issue family share the key column ``jira`` (here ``issue_key``);
an issue that changes type must leave its old table, so deletion runs against every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: list[DataFrame], columns: list[str]) -> DataFrame:
    """``UNION ALL`` of the shared ``columns`` of tables whose other columns differ."""
    parts = [t.select(*columns) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def delete_by_key(target: DataFrame, keys: DataFrame, key: str = "issue_key") -> DataFrame:
    """``target`` minus the rows whose key is among ``keys``; rows with a null key survive.

    An equi anti-join: Catalyst broadcasts a small key set and shuffles a large one (a full
    backfill), so no hint is given here.
    """
    changed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(changed, key, "left_anti")


def append_by_name(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Append ``staged`` to ``target`` by column name; a column missing on one side is null."""
    return target.unionByName(staged, allowMissingColumns=True)


def upsert(target: DataFrame, changed: DataFrame, keys: DataFrame, key: str = "issue_key") -> DataFrame:
    """New table = (old table minus every changed key) plus the changed rows now of this table."""
    return append_by_name(delete_by_key(target, keys, key), changed)
