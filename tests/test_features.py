"""Customer features on small made-up tables: nothing counts before it arrived, and nothing twice."""

from __future__ import annotations

import datetime as dt

from daybook.plans.features import customer_features


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text + "+00:00")


def test_features_hold_only_what_was_known(spark):
    january, february = dt.date(2021, 1, 31), dt.date(2021, 2, 28)
    loans = [
        (1, january, utc("2021-02-01T23:59:59"), " c1", "10"),
        (1, january, utc("2021-02-02T00:00:00"), "c2", "99"),
        (2, january, utc("2021-02-01T01:00:00"), "c1 ", "1e1"),
        (3, january, utc("2021-02-01T01:00:00"), " ", "5"),
        (1, february, utc("2021-03-01T01:00:00"), "c2", None),
        (1, dt.date(2021, 2, 27), utc("2021-02-28T01:00:00"), "c2", "7"),
    ]
    # 17:00 UTC is midnight of the next day there.
    docs = [
        ("d1", 1, utc("2021-01-05T01:00:00"), '{"value": 100}'),
        ("d1", 1, utc("2021-02-01T16:59:59"), '{"value": 200}'),
        ("d1", 1, utc("2021-02-01T17:00:00"), '{"value": 400}'),
        ("d2", 2, utc("2020-01-05T01:00:00"), '{"value": 0.5}'),
        ("d3", 2, utc("2020-01-05T01:00:00"), '{"value": 3}'),
        ("d3", None, utc("2020-02-05T01:00:00"), '{"value": 3}'),
    ]
    postings = [
        (1, 1, utc("2021-01-31T16:00:00"), "REPAY", 5.0, utc("2021-01-31T16:30:00")),
        (1, 1, utc("2021-01-31T16:00:00"), "REPAY", 5.0, utc("2021-01-31T16:30:00")),
        (2, 2, utc("2021-01-31T01:00:00"), "REPAY", None, utc("2021-01-31T02:00:00")),
        (3, 2, utc("2021-01-02T01:00:00"), "REPAY", 0.25, utc("2021-01-02T02:00:00")),
        (4, 2, utc("2021-01-01T01:00:00"), "REPAY", 64.0, utc("2021-01-01T02:00:00")),
        (5, 2, utc("2021-01-20T01:00:00"), "REPAY", 64.0, utc("2021-02-01T17:00:00")),
        (6, 2, utc("2021-01-20T01:00:00"), "FEE", 64.0, utc("2021-01-20T02:00:00")),
    ]
    tables = [
        spark.createDataFrame(loans, "loan_id bigint, mis_date_d date, etl_ts timestamp, ma_kh string, du_no_cuoi_ky string"),
        spark.createDataFrame(postings, "posting_id bigint, loan_id bigint, event_ts timestamp, txn_type string, amount double, ingest_ts timestamp"),
        spark.createDataFrame(docs, "doc_id string, loan_id bigint, captured_at timestamp, payload string"),
    ]
    found = sorted(map(tuple, customer_features(*tables).collect()))
    assert found == [(january, "c1", 2, 20.0, 200.5, 5.25, 2), (february, "c2", 1, 0.0, 400.0, 5.0, 1)]
    assert customer_features(*[t.limit(0) for t in tables]).count() == 0
