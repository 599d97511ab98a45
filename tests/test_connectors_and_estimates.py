"""Database connector settings, and the error bounds of the approximate reports."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.functions.money import read_money
from daybook.plans.exposure import approx_balance_quantiles, approx_distinct_customers
from daybook.sources.jdbc import JdbcConnection, RangeSplit, range_split, read_options
from daybook.sources.tables import read_table

# A made-up connection for option tests; nothing connects to it.
CONN = JdbcConnection("jdbc:example://db.invalid/loans", "org.example.Driver", "reader", "not-a-real-password")


def test_range_options_all_or_none():
    assert range_split() is None
    split = range_split("loan_id", 0, 100, 4)
    assert split == RangeSplit("loan_id", 0, 100, 4)
    assert split.options()["lowerBound"] == "0"
    for partial in [("loan_id", None, 100, 4), ("loan_id", 0, None, None), (None, 0, 100, 4)]:
        with pytest.raises(ValueError):
            range_split(*partial)
    with pytest.raises(ValueError):
        range_split("loan_id", 0, 100, 0)


def test_read_options_wrap_a_query_for_split_reads():
    opts = read_options(CONN, query="SELECT * FROM t", split=range_split("loan_id", 0, 10, 2), session_init="SET x = 1", custom_schema="loan_id BIGINT", server_timezone="UTC")
    assert "query" not in opts and opts["dbtable"].startswith("(SELECT * FROM t)")
    assert opts["sessionInitStatement"] == "SET x = 1" and opts["customSchema"] == "loan_id BIGINT" and opts["serverTimezone"] == "UTC"
    plain = read_options(CONN, dbtable="loan_snapshots")
    assert plain["dbtable"] == "loan_snapshots" and "partitionColumn" not in plain and "sessionInitStatement" not in plain
    with pytest.raises(ValueError):
        read_options(CONN, dbtable="a", query="b")


def test_connection_from_environment(monkeypatch):
    monkeypatch.setenv("DAYBOOK_JDBC_URL", "jdbc:example://env.invalid/x")
    monkeypatch.setenv("DAYBOOK_JDBC_USER", "u")
    conn = JdbcConnection.from_env()
    assert conn.options() == {"url": "jdbc:example://env.invalid/x", "user": "u"}
    monkeypatch.delenv("DAYBOOK_JDBC_URL")
    with pytest.raises(ValueError):
        JdbcConnection.from_env()


def test_quantiles_are_values_within_the_rank_error(spark, sf1):
    snaps = read_table(spark, sf1, "loan_snapshots")
    got = {r["mis_date_d"]: r for r in approx_balance_quantiles(snaps).collect()}
    vals = (
        snaps.where(F.col("sector_id").between(1000, 1999))
        .select("mis_date_d", read_money("du_no_cuoi_ky").cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("mis_date_d")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .collect()
    )
    assert len(vals) == len(got)
    for r in vals:
        vs = np.array(r["vs"])
        n = len(vs)
        row = got[r["mis_date_d"]]
        assert row["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = row[name]
            positions = np.nonzero(vs == value)[0] + 1
            assert len(positions) > 0
            target = math.ceil(q * n)
            assert min(abs(positions - target)) <= 0.01 * n + 1e-9


def test_distinct_customers_within_error(spark, sf1):
    snaps = read_table(spark, sf1, "loan_snapshots")
    got = {r["branch_code"]: r for r in approx_distinct_customers(snaps).collect()}
    exact = (
        snaps.where((F.col("mis_date_d") == "2021-08-31") & F.col("ma_cn_pgd").isNotNull())
        .groupBy("ma_cn_pgd")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.trim("ma_kh")).alias("customers"))
        .collect()
    )
    assert len(exact) == len(got)
    close = 0
    for r in exact:
        g = got[r["ma_cn_pgd"]]
        assert g["rows"] == r["rows"]
        err = abs(g["customers"] - r["customers"]) / max(r["customers"], 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(exact)
