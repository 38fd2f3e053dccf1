"""Landing checks: reasons for set-aside rows, copies counted once, batches stored once."""

from __future__ import annotations

import datetime as dt

from lakesync.session import fresh_dir
from lakesync.sources.fetches import check_pages, land_issue_pages, read_stored_landing, store_landing

# Landed rows made up for the test; several are deliberately broken.
ROWS = [
    (1, 10, '{"key":"A-1","id":"1","fields":{"issuetype":{"name":"Bug"},"project":{"key":"A"},"updated":"x"}}'),
    (1, 10, '{"key":"A-1","id":"1","fields":{"issuetype":{"name":"Bug"},"project":{"key":"A"},"updated":"x"}}'),
    (2, 10, '{"key":"A-2","id":2,"fields":{"issuetype":{"name":"Tâche"}},"fields":{"issuetype":{"name":"Récit"}}}'),
    (3, 10, '{"key":"A-3","fields":{"summary":"no type"}}'),
    (4, 11, '{"key":"","fields":{"issuetype":{"name":"Bug"}}}'),
    (5, 11, '{"key":42,"fields":{"issuetype":{"name":"Bug"}}}'),
    (6, 11, '[{"key":"A-6"}]'),
    (7, 11, '{"key":"A-7","fields":{"issuetype":{"na'),
    (8, 11, "{}"),
]


def _fetches(spark):
    return spark.createDataFrame(
        [(f, r, 0, dt.datetime(2025, 1, 6), None, b) for f, r, b in ROWS],
        "fetch_id bigint, run_id bigint, page_start int, fetched_at timestamp_ntz, issue_key string, body string",
    )


def test_reasons_and_copies(spark):
    landed, quarantine = land_issue_pages(_fetches(spark))
    got = {r["fetch_id"]: (r["issue_key"], r["issue_id"], r["issue_type"]) for r in landed.collect()}
    assert got == {1: ("A-1", "1", "Bug"), 2: ("A-2", "2", "Récit")}
    reasons = {r["fetch_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {3: "no_type", 4: "no_key", 5: "no_key", 6: "not_json", 7: "not_json", 8: "no_key"}
    assert landed.count() + quarantine.count() == len({f for f, _, _ in ROWS})


def test_storing_a_batch_twice_replaces_it(spark):
    folder = fresh_dir(spark, "landing")
    checked = check_pages(_fetches(spark))
    store_landing(checked, folder, "10")
    store_landing(checked, folder, "10")
    store_landing(checked.where("run_id = 11"), folder, "11")
    landed, quarantine = read_stored_landing(spark, folder)
    assert landed.count() == 2
    assert quarantine.count() == 6 + 5
