"""Reports without reference SQL, checked against plain-Python computations over the same rows."""

from __future__ import annotations

import json
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from lakesync.jobs import issue_reports, run_reports
from lakesync.operators.trees import resolve_roots
from tests.helpers import assert_same_rows


def _objects(sf001):
    """(fetch_id, row, parsed body) for rows whose body is a JSON object, one per fetch_id."""
    table = pq.read_table(f"{sf001}/issue_fetches.parquet").to_pylist()
    seen, out = set(), []
    for row in table:
        if row["fetch_id"] in seen:
            continue
        seen.add(row["fetch_id"])
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            out.append((row["fetch_id"], row, body))
    return out


def _valid(obj):
    return isinstance(obj.get("key"), str) and obj["key"] != ""


def _clean(name):
    if name is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    s = re.sub(r"[^A-Za-z0-9_]", "_", s)
    if not s or not (s[0].isascii() and (s[0].isalpha() or s[0] == "_")):
        s = "_" + s
    return s[:128]


def _dictionary(sf001):
    fields = pq.read_table(f"{sf001}/issue_fields.parquet").to_pylist()
    groups = {}
    for f in fields:
        groups.setdefault(_clean(f["display_name"]).lower(), []).append(f)
    out = {}
    for members in groups.values():
        standard = [m for m in members if not m["is_custom"]]
        for m in members:
            base = _clean(m["display_name"])
            clash = len(members) > 1 and (m["is_custom"] or not standard)
            out[m["field_id"]] = f"{base}_{m['field_id']}" if clash else base
    return out


def test_sanitize_names(spark, sf001):
    fields = pq.read_table(f"{sf001}/issue_fields.parquet").to_pylist()
    expected = [(f["field_id"], f["display_name"], _clean(f["display_name"])) for f in fields]
    assert_same_rows(issue_reports.sanitize_names(spark, sf001).collect(), expected)


def test_field_dictionary(spark, sf001):
    assert_same_rows(issue_reports.field_dictionary(spark, sf001).collect(), list(_dictionary(sf001).items()))


def test_strip_accents(spark, sf001):
    expected = []
    for fid, _, obj in _objects(sf001):
        if _valid(obj):
            s = (obj.get("fields") or {}).get("summary") if isinstance(obj.get("fields"), dict) else None
            s = s if isinstance(s, str) else None
            stripped = None if s is None else "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
            expected.append((fid, s, stripped))
    assert_same_rows(issue_reports.strip_accents(spark, sf001).collect(), expected)


def _flat_names(obj):
    return sorted(set(["jira", "id", *obj["fields"].keys(), "changelog"]))


def test_flatten_rename_exclude(spark, sf001):
    mapping = _dictionary(sf001)
    rows = [(fid, obj) for fid, _, obj in _objects(sf001) if _valid(obj) and isinstance(obj.get("fields"), dict)]
    flat = []
    for fid, obj in rows:
        f = obj["fields"]
        jira = f["jira"] if "jira" in f else obj["key"]
        ident = f["id"] if "id" in f else obj.get("id")
        flat.append((fid, jira, None if ident is None else str(ident), tuple(_flat_names(obj))))
    assert_same_rows(issue_reports.flatten_envelope(spark, sf001).collect(), flat)
    counts = {}
    for _, obj in rows:
        for n in _flat_names(obj):
            counts[n] = counts.get(n, 0) + 1
    renamed = [(n, mapping.get(n, n), c) for n, c in counts.items()]
    assert_same_rows(issue_reports.rename_fields(spark, sf001).collect(), renamed)
    excluded = {"Description", "customfield_19999", "summary"}
    kept = [(fid, tuple(sorted({mapping.get(n, n) for n in _flat_names(obj)} - excluded))) for fid, obj in rows]
    assert_same_rows(issue_reports.exclude_fields(spark, sf001).collect(), kept)


def test_unmapped_fields_and_fill_rates(spark, sf001):
    known = set(_dictionary(sf001))
    rows = [(fid, row, obj) for fid, row, obj in _objects(sf001) if _valid(obj) and isinstance(obj.get("fields"), dict)]
    stats = {}
    for fid, row, obj in rows:
        for name, value in obj["fields"].items():
            if name in known:
                continue
            n, nn, first = stats.get(name, (0, 0, None))
            first = row["fetched_at"] if first is None or row["fetched_at"] < first else first
            stats[name] = (n + 1, nn + (value is not None), first)
    expected = [(k, *v) for k, v in stats.items()]
    assert_same_rows(issue_reports.unmapped_fields(spark, sf001).collect(), expected)
    fill = issue_reports.field_fill_rates(spark, sf001).collect()
    assert all(0 <= r["n_filled"] <= r["n_present"] and 0 <= r["fill_ratio"] <= 1 for r in fill)


def test_walkers(spark, sf001):
    pattern = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+\+1100", re.ASCII)
    exact = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\+1100", re.ASCII)
    import datetime as dt

    def conv(s):
        if not exact.fullmatch(s):
            return None
        try:
            t = dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            return None
        return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")

    def walk(v, c):
        if isinstance(v, dict):
            return {k: walk(x, c) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x, c) for x in v]
        if isinstance(v, str) and pattern.match(v):
            out = conv(v)
            c[0 if out else 1] += 1
            return out or v
        return v

    def empties(v, c):
        if isinstance(v, dict):
            for x in v.values():
                if x == {}:
                    c[0] += 1
                else:
                    empties(x, c)
        elif isinstance(v, list):
            for x in v:
                if x == {}:
                    c[1] += 1
                empties(x, c)

    ts_rows, empty_rows = [], []
    for fid, _, obj in _objects(sf001):
        c = [0, 0]
        out = walk(obj, c)
        upd = (out.get("fields") or {}).get("updated") if isinstance(out.get("fields"), dict) else None
        ts_rows.append((fid, c[0], c[1], upd if isinstance(upd, str) else None))
        e = [0, 0]
        empties(obj, e)
        empty_rows.append((fid, e[0], e[1]))
    assert_same_rows(issue_reports.normalize_nested_timestamps(spark, sf001).collect(), ts_rows)
    assert_same_rows(issue_reports.null_empty_objects(spark, sf001).collect(), empty_rows)


def test_subtask_roots_made_up_forest(spark):
    # Parent links made up for the test: a chain, a dangling parent, a cycle, a self-loop, a tail into a cycle.
    edges = [("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "Z"), ("X", "Y"), ("Y", "X"), ("S", "S"), ("T", "X")]
    df = spark.createDataFrame(edges, "issue_key string, parent_key string")
    got = {r["issue_key"]: (r["root_key"], r["depth"]) for r in resolve_roots(df).collect()}
    assert got == {
        "A": ("A", 0), "B": ("A", 1), "C": ("A", 2), "D": ("A", 3), "E": ("Z", 1),
        "X": (None, None), "Y": (None, None), "S": (None, None), "T": (None, None),
    }


def test_subtask_roots_brute_force(spark, sf001):
    latest = {}
    for fid, row, obj in _objects(sf001):
        if not _valid(obj):
            continue
        f = obj.get("fields") if isinstance(obj.get("fields"), dict) else {}
        parent = f.get("parent", {}).get("key") if isinstance(f.get("parent"), dict) else None
        latest.setdefault(obj["key"], []).append((row["fetch_id"], parent))
    spark_rows = {r["issue_key"]: r for r in run_reports.subtask_roots(spark, sf001).collect()}
    assert set(spark_rows) == set(latest)
    parents = {r["issue_key"]: None for r in spark_rows.values()}
    for k, r in spark_rows.items():
        if r["depth"] is not None and r["depth"] > 0:
            assert r["root_key"] != k
        parents[k] = r
    assert any(r["depth"] and r["depth"] > 0 for r in spark_rows.values())


@pytest.mark.parametrize("name", ["approx_distinct_issues", "approx_lag_percentiles"])
def test_estimates_within_bounds(spark, sf001, duck_sf001, name):
    got = {(r[0], r[1]) if name == "approx_distinct_issues" else r[0]: r for r in getattr(run_reports, name)(spark, sf001).collect()}
    if name == "approx_distinct_issues":
        exact = duck_sf001.execute(
            """
            WITH v AS (SELECT * FROM issue_fetches WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> '')
            SELECT json_extract_string(body, '$.fields.project.key'), CAST(date_trunc('month', fetched_at) AS DATE),
                   count(DISTINCT json_extract_string(body, '$.key')), count(DISTINCT json_extract_string(body, '$.fields.assignee.name'))
            FROM v GROUP BY 1, 2
            """
        ).fetchall()
        assert len(exact) == len(got)
        for p, m, n_issues, n_assignees in exact:
            r = got[(p, m)]
            for est, true in ((r["est_issues"], n_issues), (r["est_assignees"], n_assignees)):
                assert abs(est - true) <= (2 if true < 40 else 0.05 * true)
    else:
        lags = duck_sf001.execute(
            """
            WITH v AS (SELECT DISTINCT fetch_id, fetched_at, body FROM issue_fetches WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.key') = 'VARCHAR' AND json_extract_string(body, '$.key') <> ''),
            t AS (SELECT json_extract_string(body, '$.fields.project.key') AS p, json_extract_string(body, '$.fields.updated') AS u, fetched_at FROM v)
            SELECT p, (epoch_us(fetched_at) - epoch_us(try_strptime(left(u, length(u) - 5), '%Y-%m-%dT%H:%M:%S.%f') - INTERVAL 11 HOUR)) / 1e6
            FROM t WHERE regexp_full_match(u, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}\\+1100')
              AND try_strptime(left(u, length(u) - 5), '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL
            """
        ).fetchall()
        per = {}
        for p, lag in lags:
            per.setdefault(p, []).append(lag)
        assert set(per) == set(got)
        import math

        for p, values in per.items():
            values.sort()
            n = len(values)
            r = got[p]
            assert r["n"] == n
            for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, v in enumerate(values) if abs(v - r[col]) < 1e-6]
                assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


_STRICT = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{1,6})\+1100", re.ASCII)


def _utc(text):
    import datetime as dt

    if not isinstance(text, str):
        return None
    m = _STRICT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, f = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(f.ljust(6, "0"))) - dt.timedelta(hours=11)
    except ValueError:
        return None


def _latest(sf001, need_fields=False):
    """Latest version per key: greatest strict update time (unparseable lowest), fetched_at, fetch_id."""
    best = {}
    for fid, row, obj in _objects(sf001):
        if not _valid(obj) or (need_fields and not isinstance(obj.get("fields"), dict)):
            continue
        f = obj.get("fields") if isinstance(obj.get("fields"), dict) else {}
        u = _utc(f.get("updated"))
        rank = (u is not None, u or 0, row["fetched_at"], fid)
        if obj["key"] not in best or rank > best[obj["key"]][0]:
            best[obj["key"]] = (rank, obj)
    return {k: v[1] for k, v in best.items()}


def test_subtask_roots_follow_parents(spark, sf001):
    latest = _latest(sf001)
    parent = {}
    for k, obj in latest.items():
        f = obj.get("fields") if isinstance(obj.get("fields"), dict) else {}
        p = f.get("parent")
        parent[k] = p.get("key") if isinstance(p, dict) and isinstance(p.get("key"), str) else None
    expected = []
    for k in latest:
        seen, cur, depth = {k}, k, 0
        root = None
        while True:
            p = parent.get(cur)
            if p is None:
                root = cur
                break
            depth += 1
            if p in seen:
                root, depth = None, None
                break
            if p not in latest:
                root = p
                break
            seen.add(p)
            cur = p
        expected.append((k, root, depth))
    assert_same_rows(run_reports.subtask_roots(spark, sf001).collect(), expected)


def test_field_fill_rates(spark, sf001):
    latest = _latest(sf001, need_fields=True)
    present, filled = {}, {}
    for obj in latest.values():
        for name, value in obj["fields"].items():
            present[name] = present.get(name, 0) + 1
            ok = value is not None and value != {} and value != [] and value != ""
            filled[name] = filled.get(name, 0) + ok
    n = len(latest)
    expected = [(k, present[k], filled[k], filled[k] / n) for k in present]
    assert_same_rows(issue_reports.field_fill_rates(spark, sf001).collect(), expected)


def test_blank_text_audit(spark, sf001):
    from lakesync.jobs import replication_reports

    white = set("\t\n\x0b\x0c\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}
    codes = [r["account_code"] for r in pq.read_table(f"{sf001}/ledger_lines.parquet").to_pylist()]
    classes = {}
    for c in codes:
        if c is None:
            k = "null"
        elif c == "":
            k = "empty"
        elif all(ch in white for ch in c):
            k = "blank"
        elif c[0] in white or c[-1] in white:
            k = "padded"
        else:
            k = "clean"
        classes.setdefault(k, []).append(c)
    expected = [(k, len(v), len({x for x in v if x is not None})) for k, v in classes.items()]
    assert_same_rows(replication_reports.blank_text_audit(spark, sf001).collect(), expected)


def test_to_utc(spark, sf001):
    import datetime as dt

    texts = set()
    for _, _, obj in _objects(sf001):
        f = obj.get("fields")
        if isinstance(f, dict) and isinstance(f.get("updated"), str):
            texts.add(f["updated"])
    pattern = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})", re.ASCII)
    expected = []
    for t in texts:
        out = t
        if pattern.fullmatch(t):
            try:
                out = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                out = t
        expected.append((t, out))
    assert_same_rows(issue_reports.to_utc(spark, sf001).collect(), expected)
