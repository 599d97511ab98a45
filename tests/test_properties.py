"""Laws checked on generated input: split then join gives the text back,
padded explosion keeps every piece, and squashing twice equals squashing once."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.plans.schedules import explode_schedules_padded
from daybook.plans.snapshots import snapshot_dedup_latest_load
from daybook.sources.schemas import REPAYMENT_SCHEDULES
from daybook.sources.tables import read_table
from tests.compare import canon

pieces = st.lists(st.text(alphabet="0123456789.-", max_size=6), min_size=1, max_size=5)
lists = st.one_of(st.none(), pieces.map("*".join))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(lists, lists), min_size=1, max_size=12))
def test_explode_then_join_gives_the_text_back(spark, rows):
    data = [(f"L{i}", d, a, i) for i, (d, a) in enumerate(rows)]
    df = spark.createDataFrame(data, REPAYMENT_SCHEDULES)
    out = explode_schedules_padded(df)
    joined = out.groupBy("ID").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "due_text"))), lambda s: s["due_text"]), "*").alias("d"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "amount_text"))), lambda s: s["amount_text"]), "*").alias("a"),
        F.count(F.lit(1)).alias("n"),
    )
    got = {r["ID"]: r for r in joined.collect()}
    for key, d, a, _ in data:
        d_pieces = d.split("*") if d is not None else []
        a_pieces = a.split("*") if a is not None else []
        if not d_pieces and not a_pieces:
            assert key not in got
            continue
        r = got[key]
        assert r["n"] == max(len(d_pieces), len(a_pieces))
        assert r["d"] == "*".join(d_pieces) and r["a"] == "*".join(a_pieces)


def test_latest_load_is_idempotent(spark, sf01):
    once = snapshot_dedup_latest_load(read_table(spark, sf01, "loan_snapshots"))
    twice = snapshot_dedup_latest_load(once)
    assert canon(once.collect()) == canon(twice.collect())


TOO_LARGE = "too large"


def _python_money(text):
    """Plain-Python reading of balance text: trimmed, plain or scientific decimal, rounded half up to cents."""
    import re
    from decimal import Context, ROUND_HALF_UP, Decimal

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    exact = Decimal(t)
    if exact == 0:
        return Decimal("0.00")
    if abs(exact) >= Decimal(10) ** 32:
        return TOO_LARGE
    return exact.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP, context=Context(prec=50))


money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE ,", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{1,9}(\.[0-9]{0,3})?([eE][+-]?[0-9])? ?\Z"),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_reader_matches_plain_python(spark, texts):
    from daybook.functions.money import read_money

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = [_python_money(t) for t in texts]
    if TOO_LARGE in expected:
        with pytest.raises(Exception, match="32 integer digits"):
            df.select(read_money("t")).collect()
        df = df.where(~F.col("t").isin([t for t, value in zip(texts, expected) if value == TOO_LARGE]) | F.col("t").isNull())
    got = [r[0] for r in df.select(read_money("t")).collect()]
    assert got == [value for value in expected if value != TOO_LARGE]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.sampled_from([0.0, 0.1, 0.2, 0.3, 0.7, 1.0, 2.5, 3.3, 10.0, -4.0]), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=12),
)
def test_histogram_matches_numpy(spark, values, bins):
    import numpy as np

    from daybook.operators.stats import density_histogram

    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = density_histogram(df, "x", bins).orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values), bins)
    assert [r["count"] for r in rows] == list(counts)
    assert np.allclose([r["bin_lo"] for r in rows], edges[:-1])
