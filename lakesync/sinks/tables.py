"""Writing tables to the warehouse catalog, and checking that a write really landed.

Two kinds of target, one per table name:

* **native** tables (``saveAsTable``): direct writes in any save mode, appends that add columns;
* **published** tables: the data is written to a fresh staging folder, checked, and only then
  is the name repointed to it (``CREATE OR REPLACE VIEW``). Readers see the old content or the
  new one, never a partial or missing table, and a failed run leaves the old content in place.
  Parquet has no ``DELETE``/``MERGE`` and a job may not overwrite a path it reads, so every
  rewrite of an issue table goes through this path.

Every write records a version (``lakesync.version`` table property, a nanosecond clock) and the
number of rows sent, counted during the write with an ``Observation`` so the data is not read
twice. :func:`verify_write` then checks that the version advanced and that the table holds the
rows sent.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PROPERTY = "lakesync.version"
REQUIRED_PROPERTY = "lakesync.required"  # JSON list of the columns in which every row has a value
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


class WriteNotVerified(RuntimeError):
    """The target did not change as the write said it would."""


@dataclass
class WriteResult:
    table: str
    mode: str
    rows: int | None
    version_before: int | None
    version_after: int | None
    rows_before: int | None = None
    written: bool = True
    rows_checked: bool = False


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_id(namespace: str, table: str) -> str:
    return f"{quote(namespace)}.{quote(table)}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``, optionally at an explicit location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{loc}")


def exists(spark: SparkSession, ident: str) -> bool:
    return spark.catalog.tableExists(ident)


def table_version(spark: SparkSession, ident: str) -> int | None:
    """Version recorded by the last write, 0 for a table written by others, None if missing."""
    if not exists(spark, ident):
        return None
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()}
    return int(props.get(VERSION_PROPERTY, "0"))


def _stamp(spark: SparkSession, ident: str, view: bool = False) -> int:
    version = time.time_ns()
    kind = "VIEW" if view else "TABLE"
    spark.sql(f"ALTER {kind} {ident} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}')")
    return version


def required_columns(spark: SparkSession, ident: str) -> list[str]:
    """Columns of a native table that must have a value in every row."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()}
    return json.loads(props.get(REQUIRED_PROPERTY, "[]"))


def require_columns(spark: SparkSession, ident: str, columns: list[str]) -> None:
    """Record which columns of a native table must have a value in every row."""
    text = json.dumps(columns).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{text}')")


def _observed(df: DataFrame, required: list[str] | tuple = ()) -> tuple[DataFrame, Observation]:
    """Count the rows during the write, and the values of the ``required`` columns."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    filled = [F.count(F.col(quote(name))).alias(f"filled_{i}") for i, name in enumerate(required)]
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *filled), obs


def columns_lacking_values(obs: Observation, required: list[str]) -> set[str]:
    """The required columns in which a written row had no value."""
    return {name for i, name in enumerate(required) if obs.get.get(f"filled_{i}", 0) < _row_count(obs)}


def _row_count(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def write_direct(df: DataFrame, ident: str, mode: str = "overwrite") -> WriteResult:
    """Write ``df`` to a native table in a save mode; the namespace must exist (see ``ensure_namespace``)."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    spark = df.sparkSession
    before = table_version(spark, ident)
    rows_before = spark.table(ident).count() if (before is not None and mode == "append") else None
    if mode == "ignore" and before is not None:
        return WriteResult(ident, mode, 0, before, before, written=False)
    observed, obs = _observed(df)
    observed.write.mode(mode).saveAsTable(ident)
    after = _stamp(spark, ident)
    return WriteResult(ident, mode, _row_count(obs), before, after, rows_before)


def _align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, missing ones as typed nulls, matched by name."""
    have = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        cols.append((F.col(quote(src)) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


_NUMBERS = ("tinyint", "smallint", "int", "bigint")


def _fits(new: T.DataType, held: T.DataType) -> bool:
    """Whether every value of type ``new`` is kept exactly in a column of type ``held``."""
    a, b = new.simpleString(), held.simpleString()
    if a == b or a == "void" or (a, b) in (("float", "double"), ("int", "double"), ("date", "timestamp_ntz")):
        return True
    if a in _NUMBERS and b in _NUMBERS:
        return _NUMBERS.index(a) <= _NUMBERS.index(b)
    if isinstance(new, T.DecimalType) and isinstance(held, T.DecimalType):
        return new.scale <= held.scale and new.precision - new.scale <= held.precision - held.scale
    return isinstance(held, T.StringType) and isinstance(new, (T.IntegralType, T.BooleanType, T.StringType, T.DecimalType))


def refuse_lossy(df: DataFrame, held: T.StructType, name: str) -> None:
    """Raise when the types of the table ``name`` would change values of ``df``."""
    known = {f.name.lower(): f for f in held.fields}
    lossy = [f.name for f in df.schema.fields if f.name.lower() in known and not _fits(f.dataType, known[f.name.lower()].dataType)]
    if lossy:
        raise TypeError(f"{name}: the table's types would change values of {', '.join(lossy)}")


def append_evolve(df: DataFrame, ident: str) -> WriteResult:
    """Append by column name to a native table, first adding the columns the table lacks.

    New top-level columns are added with ``ALTER TABLE ... ADD COLUMNS`` (nullable, so earlier
    rows read them as null); columns the batch lacks are appended as nulls. A column recorded as
    required (``require_columns``) turns optional when an appended row has no value for it. An append whose values
    would change in the table's types is refused. Nothing is matched
    by position.
    """
    spark = df.sparkSession
    if not exists(spark, ident):
        return write_direct(df, ident, "overwrite")
    before = table_version(spark, ident)
    rows_before = spark.table(ident).count()
    current = spark.table(ident).schema
    refuse_lossy(df, current, ident)
    known = {name.lower() for name in current.names}
    new = [f for f in df.schema.fields if f.name.lower() not in known]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {ident} ADD COLUMNS ({cols})")
        current = spark.table(ident).schema
    required = required_columns(spark, ident)
    observed, obs = _observed(_align(df, current), required)
    observed.write.mode("append").saveAsTable(ident)
    lacking = columns_lacking_values(obs, required)
    if lacking:
        require_columns(spark, ident, [name for name in required if name not in lacking])
    after = _stamp(spark, ident)
    return WriteResult(ident, "append", _row_count(obs), before, after, rows_before)


def publish(df: DataFrame, ident: str, staging_dir: str) -> WriteResult:
    """Write ``df`` to the fresh folder ``staging_dir``, verify it, then repoint ``ident`` to it.

    The staged folder is checked (it can be read back with the columns sent, and its rows are
    counted from the Parquet footers) before the name moves; the count is the ``rows`` of the
    result.

    A failure before the repoint leaves the previous content of ``ident`` readable and
    unchanged. ``staging_dir`` must not exist yet; it becomes the table's data folder.
    """
    spark = df.sparkSession
    before = table_version(spark, ident)
    observed, obs = _observed(df)
    observed.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    if [f.name for f in staged.schema.fields] != [f.name for f in df.schema.fields]:
        raise WriteNotVerified(f"{ident}: staged columns differ from the data sent")
    rows = staged.count()
    if rows != _row_count(obs):
        raise WriteNotVerified(f"{ident}: {_row_count(obs)} rows were sent, {rows} are staged")
    spark.sql(f"CREATE OR REPLACE VIEW {ident} AS SELECT * FROM parquet.`{staging_dir}`")
    after = _stamp(spark, ident, view=True)
    return WriteResult(ident, "overwrite", rows, before, after, rows_checked=True)


def replace_table(df: DataFrame, ident: str, staging_dir: str) -> WriteResult:
    """Replace a table's contents whole and return once the load is complete and verified."""
    result = publish(df, ident, staging_dir)
    verify_write(df.sparkSession, result)
    return result


def verify_write(spark: SparkSession, result: WriteResult) -> None:
    """Raise :class:`WriteNotVerified` unless the target exists, its version advanced and it
    holds the rows sent (all of them after an overwrite, the previous rows plus them after an
    append). A write skipped by mode ``ignore`` is not checked."""
    if not result.written:
        return
    after = table_version(spark, result.table)
    if after is None:
        raise WriteNotVerified(f"{result.table}: target missing after the write")
    if result.version_before is not None and not after > result.version_before:
        raise WriteNotVerified(f"{result.table}: version did not advance")
    if result.rows is None or result.rows_checked:
        return
    held = spark.table(result.table).count()
    expected = result.rows + (result.rows_before or 0) if result.mode == "append" else result.rows
    if held != expected:
        raise WriteNotVerified(f"{result.table}: holds {held} rows, expected {expected}")
