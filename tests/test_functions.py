"""Column functions: name cleaning, accent stripping, timestamp text, cursor text."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakesync.functions import json_walk
from lakesync.functions.text import clean_name, strip_accents, strip_accents_text
from lakesync.functions.timestamps import cursor_text, parse_cursor_text, parse_offset_timestamp, to_utc_text

NAMES = [
    ("Mise à jour", "Mise_a_jour"),
    ("Date d'échéance", "Date_d_echeance"),
    ("3ème niveau", "_3eme_niveau"),
    ("N° dossier", "N__dossier"),
    ("Σ Progression", "__Progression"),
    ("Cœur", "C_ur"),
    ("ﬁn²", "fin2"),
    ("État", "Etat"),
    ("Etat", "Etat"),
    ("Montant (XPF)", "Montant__XPF_"),
    ("Date de début   ", "Date_de_debut___"),
    ("1" * 128, "_" + "1" * 127),
    ("", "_"),
    (None, None),
]


def test_clean_name(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAMES], "name string")
    got = [r[0] for r in df.select(clean_name(F.col("name"))).collect()]
    assert got == [b for _, b in NAMES]


def test_clean_name_is_idempotent(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAMES], "name string")
    once = df.select(clean_name(F.col("name")).alias("n"))
    twice = once.select(clean_name(F.col("n")).alias("n"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize(
    "text, expected",
    [("é", "e"), ("ﬁ", "fi"), ("²", "2"), ("œ", "œ"), ("Æ", "Æ"), ("ø", "ø"), ("Ω", "Ω"), ("°", "°"), ("Ça va", "Ca va")],
)
def test_strip_accents_text(text, expected):
    assert strip_accents_text(text) == expected
    assert strip_accents_text(strip_accents_text(text)) == expected


def test_strip_accents_column_keeps_null(spark):
    df = spark.createDataFrame([("Équipe",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_accents(F.col("s"))).collect()] == ["Equipe", None]


OFFSET_CASES = [
    ("2024-03-01T08:15:30.123+1100", dt.datetime(2024, 2, 29, 21, 15, 30, 123000)),
    ("2024-03-01T08:15:30.1+1100", dt.datetime(2024, 2, 29, 21, 15, 30, 100000)),
    ("2024-03-01T08:15:30.123+0100", None),
    ("2024-03-01T08:15:30+1100", None),
    ("2024-03-01T08:15:30.1234567+1100", None),
    ("2024-02-30T08:15:30.123+1100", None),
    ("2024-03-01T08:15:30.123+1100 x", None),
    (None, None),
]


def test_parse_offset_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in OFFSET_CASES], "t string")
    got = [r[0] for r in df.select(parse_offset_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in OFFSET_CASES]


def test_parse_offset_timestamp_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2025-03-30T02:30:00.5+1100",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        paris = df.select(parse_offset_timestamp(F.col("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert paris == dt.datetime(2025, 3, 29, 15, 30, 0, 500000)


def test_to_utc_text(spark):
    cases = [
        ("2025-03-01T08:15:30.1+1100", "2025-02-28 21:15:30.100000"),
        ("2024-03-01T08:15:30.123+0100", "2024-03-01 07:15:30.123000"),
        ("2024-03-01T08:15:30.123+01:00", "2024-03-01 07:15:30.123000"),
        ("2024-03-01T08:15:30.123Z", "2024-03-01 08:15:30.123000"),
        ("2024-03-01T08:15:30.123-0230", "2024-03-01 10:45:30.123000"),
        ("2024-03-01T08:15:30+1100", "2024-03-01T08:15:30+1100"),
        ("2024-02-30T08:15:30.123+1100", "2024-02-30T08:15:30.123+1100"),
        ("not a date", "not a date"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string")
    assert [r[0] for r in df.select(to_utc_text(F.col("t"))).collect()] == [b for _, b in cases]


def test_cursor_text_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 21, 15, 30, 123000),)], "ts timestamp_ntz")
    assert df.select(cursor_text(F.col("ts"))).collect()[0][0] == "2024/03/01 08:15"
    assert spark.range(1).select(parse_cursor_text("2024/03/01 08:15")).collect()[0][0] == dt.datetime(2024, 2, 29, 21, 15)


def test_walker_converts_values_not_keys():
    import re

    candidate = re.compile(json_walk.CANDIDATE_PATTERN, re.ASCII)
    counts = [0, 0]
    doc = {
        "2024-03-01T08:15:30.123+1100": "2024-03-01T08:15:30.123+1100",
        "list": ["2024-03-01T08:15:30.1+1100", "2024-03-01T08:15:30.1234567+1100"],
        "deep": {"x": [{"y": "2024-02-30T08:15:30.123+1100"}]},
        "other": "2024-03-01T08:15:30.123+0100",
    }
    out = json_walk.convert_timestamps(doc, candidate, counts)
    assert counts == [2, 2]
    assert "2024-03-01T08:15:30.123+1100" in out
    assert out["2024-03-01T08:15:30.123+1100"] == "2024-02-29 21:15:30.123000"
    assert out["list"] == ["2024-02-29 21:15:30.100000", "2024-03-01T08:15:30.1234567+1100"]
    assert out["other"] == "2024-03-01T08:15:30.123+0100"


@pytest.mark.parametrize(
    "doc, expected, counts",
    [
        ({"a": {}}, {"a": None}, [1, 0]),
        ({"a": {"b": {}}}, {"a": {"b": None}}, [1, 0]),
        ({"a": [{"b": {}}]}, {"a": [{"b": None}]}, [1, 0]),
        ({"a": [{}], "b": [], "c": "{}"}, {"a": [{}], "b": [], "c": "{}"}, [0, 1]),
    ],
)
def test_null_empty_objects(doc, expected, counts):
    seen = [0, 0]
    assert json_walk.null_empty_objects(doc, seen) == expected
    assert seen == counts


@pytest.mark.parametrize(
    "value, text",
    [(["a", ["b", "c"]], "a, b, c"), (["a", None], "a, None"), ([], ""), ([["a"], [], ["b"]], "a, , b"),
     (None, "None"), (True, "True"), (3.0, "3.0"), (12.5, "12.5"), (5, "5")],
)
def test_render_value(value, text):
    assert json_walk.render_value(value) == text


def test_stringify_udf_reads_python_numbers(spark):
    # Bodies made up for the test: a float written with a zero fraction, an integer, absent labels.
    bodies = ['{"key":"A-1","fields":{"labels":["x",["y"]],"customfield_10102":3.0}}', '{"key":"A-2","fields":{"customfield_10102":5}}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    udf = json_walk.stringify_fields_udf(["labels", "customfield_10102"])
    got = [tuple(r[0]) for r in df.select(udf(F.col("body"))).collect()]
    assert got == [("x, y", "3.0"), ("None", "5")]


def test_wall_clock_helpers_ignore_daylight_saving_gaps(spark):
    from lakesync.functions.timestamps import parse_utc_text, truncate_ntz

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2025-03-09 02:16:54.627000",)], "t string").select(parse_utc_text(F.col("t")).alias("ts"))
        row = df.select("ts", truncate_ntz(F.col("ts"), "hour").alias("h"), truncate_ntz(F.col("ts"), "minute").alias("m")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["ts"] == dt.datetime(2025, 3, 9, 2, 16, 54, 627000)
    assert row["h"] == dt.datetime(2025, 3, 9, 2, 0) and row["m"] == dt.datetime(2025, 3, 9, 2, 16)


def test_shared_dir_comes_from_the_session(spark):
    from lakesync.session import fresh_dir, shared_dir

    root = shared_dir(spark)
    assert root and fresh_dir(spark, "x").startswith(root + "/x-")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_timestamp_text_edge_cases(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 on 9 March 2025 does not exist there
    try:
        texts = ["2025-03-09T13:30:00.0+1100", "2025-03-09T13:30:00.0+1100\n", "2025-03-09T13:30:00.0+1175"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(to_utc_text(F.col("t"))).collect()] == ["2025-03-09 02:30:00.000000", *texts[1:]]
        parsed = parse_offset_timestamp(F.col("t"))
        assert [r[0] for r in df.select(cursor_text(parsed, "Z")).collect()] == ["2025/03/09 02:30", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_documents_are_walked_a_few_at_a_time():
    body = '{"key": "A-1", "fields": {"updated": "2025-01-01T11:00:00.0+1100"}}'
    bodies, extra = pa.array([body, None] * 1000), pa.array([None, '{"n": 1}'] * 1000)
    records = list(json_walk.issue_record_udf({}, []).func(iter([(bodies, extra)])))
    stats = list(json_walk.timestamp_stats_udf().func(iter([bodies])))
    for parts in (records, stats):
        assert sum(map(len, parts)) == 2000 and max(map(len, parts)) <= json_walk.AT_ONCE
    assert stats[-1].to_pylist()[-2:] == [
        {"n_converted": 1, "n_unchanged": 0, "updated_out": "2025-01-01 00:00:00.000000"},
        {"n_converted": None, "n_unchanged": None, "updated_out": None},
    ]
