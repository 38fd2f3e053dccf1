"""Source catalogs: table discovery, selection lists, column metadata, drift and sizing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target size of one output partition when a table is copied: 9 MiB of source bytes.
PARTITION_BYTES = 9 * 1024 * 1024

# Column type classes the warehouse load cannot take as they are.
UNSUPPORTED_TYPE_PREFIXES = ("array<", "map<")
UNSUPPORTED_TYPES = ("binary",)

# Warehouse dataset of a source schema: this prefix plus the lower-cased schema name.
TARGET_DATASET_PREFIX = "ods_"


def discover(catalog: DataFrame, schema: str) -> DataFrame:
    """Tables and views of one schema, names exactly as stored (exact, case-sensitive match)."""
    return catalog.where(F.col("table_schema") == F.lit(schema))


def select_tables(tables: DataFrame, exclude: list[str] | None = None, only: list[str] | None = None) -> DataFrame:
    """Apply the selection lists: a non-empty ``only`` list wins over ``exclude``; exact names."""
    if only:
        return tables.where(F.col("table_name").isin(list(only)))
    if exclude:
        return tables.where(~F.col("table_name").isin(list(exclude)))
    return tables


def is_unsupported(data_type) -> F.Column:
    t = F.lower(F.trim(data_type))
    cond = t.isin(list(UNSUPPORTED_TYPES))
    for prefix in UNSUPPORTED_TYPE_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


def supported_columns(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns kept for a copy (binary, array and map columns dropped), with the table name.

    A column listed twice (the same table and position) is kept once.
    """
    return (
        columns.dropDuplicates(["table_oid", "ordinal"])
        .where(~is_unsupported(F.col("data_type")))
        .join(catalog.select("table_oid", "table_name"), "table_oid")
        .select("table_oid", "table_name", "column_name", "ordinal", "data_type")
    )


def partition_count(total_bytes, partition_bytes: int = PARTITION_BYTES) -> F.Column:
    """``ceil(bytes / partition_bytes)`` for a known positive size, else null (keep the layout)."""
    b = F.col(total_bytes) if isinstance(total_bytes, str) else total_bytes
    return F.when(b > 0, F.ceil(b / F.lit(partition_bytes))).cast("long")


def partitions_for(total_bytes: int | None, partition_bytes: int = PARTITION_BYTES) -> int | None:
    """Python twin of :func:`partition_count` for the driver-side copy loop."""
    if total_bytes is None or total_bytes <= 0:
        return None
    return math.ceil(total_bytes / partition_bytes)


def target_dataset(schema_col) -> F.Column:
    return F.concat(F.lit(TARGET_DATASET_PREFIX), F.lower(schema_col))


def schema_delta(catalog: DataFrame, columns: DataFrame, targets: DataFrame) -> DataFrame:
    """``table_oid, added, removed``: lower-cased column-name set differences, for tables with a target.

    Works on all tables at once: one full outer join of (table, name) pairs, then one
    aggregation per table.
    """
    src_tables = catalog.select(
        "table_oid", target_dataset(F.col("table_schema")).alias("dataset"), "table_name"
    )
    tgt = targets.select("dataset", "table_name", F.lower("column_name").alias("name")).distinct()
    tgt_pairs = tgt.join(src_tables, ["dataset", "table_name"]).select("table_oid", "name", F.lit(True).alias("in_tgt"))
    has_target = tgt_pairs.select("table_oid").distinct()
    src_pairs = (
        columns.select("table_oid", F.lower("column_name").alias("name"))
        .distinct()
        .join(has_target, "table_oid", "left_semi")
        .select("table_oid", "name", F.lit(True).alias("in_src"))
    )
    both = src_pairs.join(tgt_pairs, ["table_oid", "name"], "full")
    return both.groupBy("table_oid").agg(
        F.sort_array(F.collect_list(F.when(F.col("in_tgt").isNull(), F.col("name")))).alias("added"),
        F.sort_array(F.collect_list(F.when(F.col("in_src").isNull(), F.col("name")))).alias("removed"),
    )


def recreate_on_drift(catalog: DataFrame, columns: DataFrame, targets: DataFrame) -> DataFrame:
    """``table_oid, dataset, table_name, action``: 'recreate' when the name sets differ, else 'keep'."""
    delta = schema_delta(catalog, columns, targets)
    names = catalog.select("table_oid", target_dataset(F.col("table_schema")).alias("dataset"), "table_name")
    drift = (F.size("added") > 0) | (F.size("removed") > 0)
    return delta.join(names, "table_oid").select(
        "table_oid", "dataset", "table_name", F.when(drift, "recreate").otherwise("keep").alias("action")
    )
