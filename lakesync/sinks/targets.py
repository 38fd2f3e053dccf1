"""Replication targets: where a copied table goes, and how its version is read.

* :class:`CatalogTarget` writes native tables of the session catalog (``saveAsTable``). Catalog
  names are case-insensitive and limited to letters, digits and ``_``.
* :class:`FolderTarget` writes one Parquet folder per table below a dataset folder. Names keep
  their case, spaces and accents, as warehouse table names do. The version of a table is the
  commit time of its last write (the ``_SUCCESS`` marker Spark writes when a job commits).

Both count the rows sent during the write (an ``Observation``) and expose the same checks.

Parquet folders cannot say which columns must have a value. :class:`FolderTarget` keeps that, with the
names and types of the columns, in the file ``_table_schema.json`` of the folder; the first append writes it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakesync.sinks import tables

SCHEMA_FILE = "_table_schema.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass
class FolderTarget:
    """Tables as Parquet folders ``<root>/<dataset>/<table>``."""

    spark: SparkSession
    root: str

    def path(self, dataset: str, table: str) -> str:
        for part in (dataset, table):
            if "/" in part or part in ("", ".", ".."):
                raise ValueError(f"unusable name for a folder: {part!r}")
        return f"{self.root}/{dataset}/{table}"

    def ensure_dataset(self, dataset: str) -> None:
        p, fs = _fs(self.spark, f"{self.root}/{dataset}")
        fs.mkdirs(p)

    def version(self, dataset: str, table: str) -> int | None:
        p, fs = _fs(self.spark, self.path(dataset, table) + "/_SUCCESS")
        return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else None

    def exists(self, dataset: str, table: str) -> bool:
        return self.version(dataset, table) is not None

    def columns(self, dataset: str, table: str) -> list[str] | None:
        if not self.exists(dataset, table):
            return None
        return self.schema(dataset, table).names

    def schema(self, dataset: str, table: str) -> T.StructType:
        """Columns of a table; those that must have a value are not nullable."""
        p, fs = _fs(self.spark, f"{self.path(dataset, table)}/{SCHEMA_FILE}")
        if not fs.exists(p):
            return self.spark.read.parquet(self.path(dataset, table)).schema
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return T.StructType.fromJson(json.loads(text))

    def set_schema(self, dataset: str, table: str, schema: T.StructType) -> None:
        """Publish the columns of a table: written beside the old file, then renamed over it."""
        folder = self.path(dataset, table)
        new, fs = _fs(self.spark, f"{folder}/_{uuid.uuid4().hex}.json")
        stream = fs.create(new)
        try:
            stream.write(bytearray(schema.json().encode()))
        finally:
            stream.close()
        jvm = self.spark.sparkContext._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        renames = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        renames[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(new, _fs(self.spark, f"{folder}/{SCHEMA_FILE}")[0], renames)

    def drop(self, dataset: str, table: str) -> None:
        """Nothing to do: an overwrite replaces a folder's data and schema together, so a table
        whose columns drifted is recreated by the write itself."""

    def read(self, dataset: str, table: str) -> DataFrame:
        return self.spark.read.schema(self.schema(dataset, table)).parquet(self.path(dataset, table))

    def append(self, df: DataFrame, dataset: str, table: str) -> tables.WriteResult:
        """Append by column name, ignoring case; the table gains the columns it lacks.

        New columns are optional, and a required column turns optional when an appended row has no
        value for it. Rows are committed first and the columns published after them, so a failed
        append changes nothing. An append whose values would change in the table's types is refused.
        """
        held = self.schema(dataset, table)
        tables.refuse_lossy(df, held, table)
        known = {name.lower() for name in held.names}
        added = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields if f.name.lower() not in known]
        wide = T.StructType(held.fields + added)
        before, rows_before = self.version(dataset, table), self.read(dataset, table).count()
        required = [f.name for f in held.fields if not f.nullable]
        observed, obs = tables._observed(tables._align(df, wide), required)
        observed.write.mode("append").parquet(self.path(dataset, table))
        lacking = tables.columns_lacking_values(obs, required)
        self.set_schema(dataset, table, T.StructType([T.StructField(f.name, f.dataType, f.nullable or f.name in lacking) for f in wide.fields]))
        return tables.WriteResult(self.path(dataset, table), "append", tables._row_count(obs), before, self.version(dataset, table), rows_before)

    def write(self, df: DataFrame, dataset: str, table: str, mode: str = "overwrite") -> tables.WriteResult:
        path = self.path(dataset, table)
        before = self.version(dataset, table)
        rows_before = self.read(dataset, table).count() if (before is not None and mode == "append") else None
        if mode == "ignore" and before is not None:
            return tables.WriteResult(path, mode, 0, before, before, written=False)
        observed, obs = tables._observed(df)
        observed.write.mode(mode).parquet(path)
        return tables.WriteResult(path, mode, tables._row_count(obs), before, self.version(dataset, table), rows_before)

    def verify(self, dataset: str, table: str, result: tables.WriteResult) -> None:
        """Raise unless the folder exists, its commit time moved and it holds the rows sent."""
        if not result.written:
            return
        after = self.version(dataset, table)
        if after is None:
            raise tables.WriteNotVerified(f"{table}: target missing after the write")
        if result.version_before is not None and not after > result.version_before:
            raise tables.WriteNotVerified(f"{table}: version did not advance")
        held = self.read(dataset, table).count()
        expected = result.rows + (result.rows_before or 0) if result.mode == "append" else result.rows
        if held != expected:
            raise tables.WriteNotVerified(f"{table}: holds {held} rows, expected {expected}")


@dataclass
class CatalogTarget:
    """Native tables of the session catalog, one namespace per dataset."""

    spark: SparkSession
    location_root: str | None = None

    def ident(self, dataset: str, table: str) -> str:
        return tables.table_id(dataset, table)

    def ensure_dataset(self, dataset: str) -> None:
        loc = f"{self.location_root}/{dataset}" if self.location_root else None
        tables.ensure_namespace(self.spark, dataset, loc)

    def version(self, dataset: str, table: str) -> int | None:
        return tables.table_version(self.spark, self.ident(dataset, table))

    def exists(self, dataset: str, table: str) -> bool:
        return tables.exists(self.spark, self.ident(dataset, table))

    def columns(self, dataset: str, table: str) -> list[str] | None:
        return self.spark.table(self.ident(dataset, table)).columns if self.exists(dataset, table) else None

    def drop(self, dataset: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(dataset, table)}")

    def read(self, dataset: str, table: str) -> DataFrame:
        return self.spark.table(self.ident(dataset, table))

    def write(self, df: DataFrame, dataset: str, table: str, mode: str = "overwrite") -> tables.WriteResult:
        return tables.write_direct(df, self.ident(dataset, table), mode)

    def append(self, df: DataFrame, dataset: str, table: str) -> tables.WriteResult:
        """Append by column name; new columns are added, and required ones relaxed where values lack."""
        return tables.append_evolve(df, self.ident(dataset, table))

    def verify(self, dataset: str, table: str, result: tables.WriteResult) -> None:
        tables.verify_write(self.spark, result)
