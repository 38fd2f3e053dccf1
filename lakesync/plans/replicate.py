"""Schema replication: copy every selected table of a source schema to the warehouse.

For each selected table (one Spark job per table; only table names and sizes reach the
driver):

1. read the whole table from the source (executors read; a JDBC read is split into ranges of the
   column that ``CopyOptions.partition_columns`` names for the table, null values included);
2. optionally drop binary, array and map columns;
3. cast every top-level decimal to a 32-bit float (the warehouse convention; ``double`` or no
   cast are options);
4. repartition to ``ceil(bytes / 9 MiB)`` when the source reports a size; an unknown size
   leaves the layout as read and never fails the table;
5. in overwrite mode, drop the target first when its lower-cased column names differ from the
   data's (schema drift), so the write recreates it;
6. write, counting the rows sent during the write;
7. verify: the target exists, its version advanced, and it holds the rows sent.

A failing table is recorded and the job goes on; at the end :class:`ReplicationFailed` names
every failed table once and carries the full report. With ``fail_fast`` the job stops at the
first failure instead. Tables are copied by a small pool of driver threads, so several Spark
jobs share the cluster.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators.catalog import PARTITION_BYTES, partitions_for, select_tables
from lakesync.operators.schema import decimals_to_float, drop_unsupported

REPORT_SCHEMA = (
    "table_schema string, table_name string, status string, rows_written bigint, partitions bigint, "
    "error string, seconds double, kept_columns array<string>"
)


class ReplicationFailed(RuntimeError):
    """Raised once after all tables, naming every failed table; ``report`` has every table."""

    def __init__(self, failed: list[str], report: DataFrame):
        super().__init__("tables failed: " + ", ".join(failed))
        self.failed = failed
        self.report = report


@dataclass
class CopyOptions:
    mode: str = "overwrite"
    decimal_type: str | None = "float"
    drop_unsupported: bool = False
    size_repartition: bool = True
    partition_bytes: int = PARTITION_BYTES
    check_drift: bool = True
    verify: bool = True
    fail_fast: bool = False
    parallel_tables: int = 4
    partition_columns: dict[str, str] = field(default_factory=dict)  # table -> numeric column that splits its read
    read_partitions: int = 8
    target_dataset: object = field(default=None)

    def dataset_for(self, schema: str) -> str:
        if callable(self.target_dataset):
            return self.target_dataset(schema)
        return f"ods_{schema.lower()}"


def column_drift(target_columns: list[str] | None, source_columns: list[str]) -> bool:
    """True when a target exists and its lower-cased column-name set differs from the source's."""
    if target_columns is None:
        return False
    return {c.lower() for c in target_columns} != {c.lower() for c in source_columns}


def copy_table(source, target, schema: str, table: str, options: CopyOptions) -> dict:
    """Copy one table; return its report row (never raises for a table-level failure)."""
    started = time.monotonic()
    row = {"table_schema": schema, "table_name": table, "status": "failed", "rows_written": None,
           "partitions": None, "error": None, "seconds": None, "kept_columns": None}
    try:
        column = options.partition_columns.get(table)
        split = {"partition_column": column, "num_partitions": options.read_partitions} if column else {}
        df = source.read_table(schema, table, **split)
        if options.drop_unsupported:
            df = drop_unsupported(df)
        row["kept_columns"] = df.columns
        if options.decimal_type:
            df = decimals_to_float(df, options.decimal_type)
        if options.size_repartition:
            n = partitions_for(source.table_size(schema, table), options.partition_bytes)
            row["partitions"] = n
            if n is not None:
                df = df.repartition(n)
        dataset = options.dataset_for(schema)
        target.ensure_dataset(dataset)
        if options.mode == "overwrite" and options.check_drift and column_drift(target.columns(dataset, table), df.columns):
            target.drop(dataset, table)
        result = target.write(df, dataset, table, options.mode)
        if options.verify:
            target.verify(dataset, table, result)
        row["status"] = "ok"
        row["rows_written"] = result.rows
    except Exception as exc:  # a table fails alone; the error is reported
        row["error"] = f"{type(exc).__name__}: {str(exc).splitlines()[0][:500] if str(exc) else ''}"
    row["seconds"] = time.monotonic() - started
    return row


def replicate_schema(
    spark: SparkSession,
    source,
    target,
    schema: str,
    exclude: list[str] | None = None,
    only: list[str] | None = None,
    options: CopyOptions | None = None,
) -> DataFrame:
    """Copy the selected tables of ``schema``; return the per-table report.

    Raises :class:`ReplicationFailed` (carrying the report) when any table failed.
    """
    options = options or CopyOptions()
    catalog = source.catalog().where(F.col("table_schema") == F.lit(schema))
    selected = select_tables(catalog, exclude=exclude, only=only)
    names = sorted(r["table_name"] for r in selected.select("table_name").distinct().collect())
    rows = []
    if options.fail_fast:
        for name in names:
            row = copy_table(source, target, schema, name, options)
            rows.append(row)
            if row["status"] != "ok":
                break
    else:
        with ThreadPoolExecutor(max_workers=max(1, options.parallel_tables)) as pool:
            rows = list(pool.map(lambda n: copy_table(source, target, schema, n, options), names))
    return _finish(spark, rows)


def _finish(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The report of all tables; raises when one failed."""
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    failed = [r["table_name"] for r in rows if r["status"] != "ok"]
    if failed:
        raise ReplicationFailed(failed, report)
    return report


def append_schema(spark: SparkSession, source, target, schema: str, options: CopyOptions | None = None) -> DataFrame:
    """Append what ``source`` reads to every table of ``schema`` that the warehouse already holds.

    Columns are matched by name; targets gain the columns they lack, and required columns turn
    optional where an appended row has no value. Tables without a target are left alone. A failing
    table's target stays unchanged; failures are reported as by :func:`replicate_schema`.
    """
    options = options or CopyOptions()
    dataset = options.dataset_for(schema)
    names = sorted(r["table_name"] for r in source.catalog().where(F.col("table_schema") == schema).select("table_name").distinct().collect())

    def append(table: str) -> dict:
        started = time.monotonic()
        row = dict.fromkeys(("rows_written", "partitions", "error", "kept_columns")) | {"table_schema": schema, "table_name": table, "status": "failed"}
        try:
            df = source.read_table(schema, table)
            row["kept_columns"] = df.columns
            result = target.append(decimals_to_float(df, options.decimal_type) if options.decimal_type else df, dataset, table)
            target.verify(dataset, table, result)
            row |= {"status": "ok", "rows_written": result.rows}
        except Exception as exc:  # a table fails alone; the error is reported
            row["error"] = f"{type(exc).__name__}: {str(exc)[:500]}"
        return row | {"seconds": time.monotonic() - started}

    with ThreadPoolExecutor(max_workers=max(1, options.parallel_tables)) as pool:
        rows = list(pool.map(append, [name for name in names if target.exists(dataset, name)]))
    return _finish(spark, rows)
