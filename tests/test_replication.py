"""Schema replication: catalog selection, casts, drift, sizing, write checks, failures, JDBC."""

from __future__ import annotations

import decimal
import uuid

import pytest
from pyspark.sql import functions as F

from lakesync.operators.catalog import partitions_for, schema_delta, select_tables
from lakesync.operators.schema import decimals_to_float, drop_unsupported
from lakesync.plans.replicate import CopyOptions, ReplicationFailed, column_drift, copy_table, replicate_schema
from lakesync.session import fresh_dir
from lakesync.sinks import tables
from lakesync.sinks.targets import CatalogTarget, FolderTarget
from lakesync.sources.database import DERBY, JdbcSource, ParquetSource, jdbc_url


def _delta(spark, target_cols, source_cols):
    catalog = spark.createDataFrame([(1, "test", "users")], "table_oid bigint, table_schema string, table_name string")
    columns = spark.createDataFrame([(1, c) for c in source_cols], "table_oid bigint, column_name string")
    targets = spark.createDataFrame([("ods_test", "users", c) for c in target_cols], "dataset string, table_name string, column_name string")
    row = schema_delta(catalog, columns, targets).collect()[0]
    return row["added"], row["removed"]


@pytest.mark.parametrize(
    "target, source, added, removed",
    [
        (["total"], ["zone", "total", "area"], ["area", "zone"], []),
        (["zone", "total", "area"], ["total"], [], ["area", "zone"]),
        (["Total", "old_rate"], ["total", "new_rate"], ["new_rate"], ["old_rate"]),
        (["AREA", "total"], ["area", "Total"], [], []),
    ],
)
def test_schema_delta(spark, target, source, added, removed):
    assert _delta(spark, target, source) == (added, removed)
    assert column_drift(target, source) == bool(added or removed)


@pytest.mark.parametrize(
    "exclude, only, expected",
    [(None, None, ["accounts", "audit", "invoices"]), (["audit"], None, ["accounts", "invoices"]),
     (None, ["audit"], ["audit"]), (["audit"], ["audit"], ["audit"])],
)
def test_table_selection(spark, exclude, only, expected):
    catalog = spark.createDataFrame(
        [("test", "accounts"), ("test", "audit"), ("test", "invoices"), ("other", "accounts")], "table_schema string, table_name string"
    )
    tables_ = select_tables(catalog.where(F.col("table_schema") == "test"), exclude, only)
    assert sorted(r[0] for r in tables_.select("table_name").collect()) == expected


@pytest.mark.parametrize("size, parts", [(0, None), (None, None), (1, 1), (9437184, 1), (9437185, 2), (1073741824, 114)])
def test_partitions_for(size, parts):
    assert partitions_for(size) == parts


def test_decimal_cast_and_unsupported_columns(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("16777217"), " a ", decimal.Decimal("1234567.89"), b"x", [decimal.Decimal("1.50")], {"k": "v"}),
         (None, "", None, None, None, None)],
        "id decimal(10,0), login string, balance decimal(12,2), photo binary, rates array<decimal(5,2)>, attrs map<string,string>",
    )
    cast = decimals_to_float(df)
    assert [f.dataType.simpleString() for f in cast.schema.fields] == [
        "float", "string", "float", "binary", "array<decimal(5,2)>", "map<string,string>"
    ]
    rows = cast.collect()
    assert rows[0]["id"] == 16777216.0 and rows[0]["balance"] == 1234567.875 and rows[0]["login"] == " a "
    assert rows[1]["id"] is None and rows[1]["login"] == ""
    assert drop_unsupported(df).columns == ["id", "login", "balance"]


def test_write_check_catches_unmoved_version(spark):
    target = FolderTarget(spark, fresh_dir(spark, "wh"))
    target.ensure_dataset("ods")
    first = target.write(spark.range(3), "ods", "t")
    target.verify("ods", "t", first)
    stale = tables.WriteResult(first.table, "overwrite", 3, target.version("ods", "t"), None)
    with pytest.raises(tables.WriteNotVerified):
        target.verify("ods", "t", stale)
    missing = tables.WriteResult("x", "overwrite", 3, None, None)
    with pytest.raises(tables.WriteNotVerified):
        target.verify("ods", "absent", missing)


def test_catalog_target_save_modes(spark):
    ns = f"ods_{uuid.uuid4().hex[:8]}"
    target = CatalogTarget(spark, fresh_dir(spark, "catalog"))
    target.ensure_dataset(ns)
    r1 = target.write(spark.range(5), ns, "t", "overwrite")
    target.verify(ns, "t", r1)
    r2 = target.write(spark.range(5, 8), ns, "t", "append")
    target.verify(ns, "t", r2)
    assert target.read(ns, "t").count() == 8 and r2.rows == 3
    r3 = target.write(spark.range(100), ns, "t", "ignore")
    assert not r3.written and target.read(ns, "t").count() == 8
    with pytest.raises(Exception):
        target.write(spark.range(1), ns, "t", "error")


class _FailingSource(ParquetSource):
    """Wraps a source so that reading one chosen table raises."""

    def __init__(self, base, broken):
        super().__init__(base.spark, base.tables, base.catalog_df)
        self.broken = broken

    def read_table(self, schema, table, partition_column=None, num_partitions=None):
        if table == self.broken:
            raise RuntimeError(f"connection lost while reading {table}")
        return super().read_table(schema, table)


def _three_table_source(spark):
    folder = fresh_dir(spark, "src")
    paths = {}
    for name, n in [("accounts", 4), ("audit", 2), ("invoices", 7)]:
        spark.range(n).select(F.col("id"), F.col("id").cast("decimal(12,2)").alias("amount")).write.parquet(f"{folder}/{name}")
        paths[("test", name)] = f"{folder}/{name}"
    catalog = spark.createDataFrame(
        [("test", "accounts", "BASE TABLE", 10), ("test", "audit", "BASE TABLE", None), ("test", "invoices", "BASE TABLE", 0)],
        "table_schema string, table_name string, table_type string, total_bytes bigint",
    )
    return ParquetSource(spark, paths, catalog)


def test_one_failing_table_is_isolated(spark):
    source = _FailingSource(_three_table_source(spark), "audit")
    target = FolderTarget(spark, fresh_dir(spark, "wh"))
    with pytest.raises(ReplicationFailed) as failed:
        replicate_schema(spark, source, target, "test")
    assert failed.value.failed == ["audit"]
    report = {r["table_name"]: r for r in failed.value.report.collect()}
    assert report["accounts"]["status"] == "ok" and report["accounts"]["rows_written"] == 4
    assert report["invoices"]["status"] == "ok" and report["invoices"]["partitions"] is None
    assert report["audit"]["status"] == "failed" and "connection lost" in report["audit"]["error"]
    assert target.read("ods_test", "invoices").schema["amount"].dataType.simpleString() == "float"


def test_a_table_that_outgrew_its_listed_size_is_copied_in_more_parts(spark):
    source, target = _three_table_source(spark), FolderTarget(spark, fresh_dir(spark, "wh"))
    row = copy_table(source, target, "test", "accounts", CopyOptions(partition_bytes=500))  # listed with 10 bytes
    assert row["status"] == "ok" and row["rows_written"] == 4 and row["partitions"] > 1


def test_fail_fast_stops_at_first_failure(spark):
    source = _FailingSource(_three_table_source(spark), "audit")
    target = FolderTarget(spark, fresh_dir(spark, "wh"))
    with pytest.raises(ReplicationFailed) as failed:
        replicate_schema(spark, source, target, "test", options=CopyOptions(fail_fast=True))
    assert [r["table_name"] for r in failed.value.report.collect()] == ["accounts", "audit"]


def test_drift_recreates_target(spark):
    source = _three_table_source(spark)
    target = FolderTarget(spark, fresh_dir(spark, "wh"))
    target.ensure_dataset("ods_test")
    spark.createDataFrame([(1, "x")], "id bigint, old_column string").write.parquet(target.path("ods_test", "accounts"))
    replicate_schema(spark, source, target, "test", only=["accounts"])
    assert target.columns("ods_test", "accounts") == ["id", "amount"]
    assert target.read("ods_test", "accounts").count() == 4


def test_jdbc_source_on_embedded_derby(spark):
    url = f"derby:memory:{uuid.uuid4().hex};create=true"
    rows = [(i, f" code {i} " if i % 2 else "", float(i) * 1.5) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "entry_id int, account_code string, amount double")
    df.write.format("jdbc").option("url", jdbc_url(url)).option("driver", DERBY.driver).option("dbtable", "APP.LEDGER").save()
    source = JdbcSource(spark, url, DERBY, {"pushDownPredicate": "false"})
    whole = source.read_table("APP", "LEDGER")
    split = source.read_table("APP", "LEDGER", partition_column="entry_id", num_partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect()) == sorted(rows)
    df.where("entry_id > 18").select(F.lit(None).cast("int").alias("entry_id"), "account_code", "amount").write.format("jdbc").option(
        "url", jdbc_url(url)).option("driver", DERBY.driver).option("dbtable", "APP.LEDGER").mode("append").save()
    target = FolderTarget(spark, fresh_dir(spark, "wh"))
    options = CopyOptions(partition_columns={"LEDGER": "entry_id"}, read_partitions=4, size_repartition=False)
    copied = copy_table(source, target, "APP", "LEDGER", options)
    assert (copied["status"], copied["rows_written"]) == ("ok", 22)
    result = target.read("ods_app", "LEDGER")
    assert result.where("entry_id IS NULL").count() == 2 and len(result.inputFiles()) == 4
    queried = source.query('SELECT "entry_id", "account_code" FROM APP.LEDGER WHERE "entry_id" <= 2')
    assert sorted(tuple(r) for r in queried.collect()) == [(1, " code 1 "), (2, "")]
    names = {(r["TABLE_SCHEMA"], r["TABLE_NAME"]) for r in source.catalog().collect()}
    assert ("APP", "LEDGER") in names
