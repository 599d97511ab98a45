"""Table operators on small tables built here, including NULLs, repeats and ties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.operators.columns import (
    affix_cols,
    apply_cols,
    convert_to_int,
    invalid_flag_tokens,
    parse_bool_cols,
    rename_cols,
    select_cols,
    select_common,
    trim_cols,
    upper_cols,
)
from daybook.operators.filters import LOAN_SCOPE, RunWindow, effective_dated_filter, run_window_filter, ytd_with_opening
from daybook.operators.multivalue import explode_aligned, split_literal
from daybook.operators.sampling import head, sample_exact_by_key, sample_fraction_by_key, top_n
from daybook.operators.sets import add_rows, checked_union, empty_clone, expect_schema, missing_columns
from daybook.operators.spine import date_spine, day_range, month_spine
from daybook.operators.stats import density_histogram, group_sum, normal_overlay
from daybook.operators.versions import squash, version_ranges


def test_rename_swaps_at_once_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    swapped = rename_cols(df, {"a": "b", "b": "a", "zzz": "q"})
    assert swapped.columns == ["b", "a"] and tuple(swapped.first()) == (1, 2)
    with pytest.raises(ValueError):
        rename_cols(df, {"a": "b"})


def test_select_cols_with_mapping_keeps_the_given_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_cols(df, {"c": "x", "a": "y"}).columns == ["x", "y"]


def test_affix_all_when_no_columns_given(spark):
    df = spark.createDataFrame([(1, 2, 3)], "k int, b int, c int")
    assert affix_cols(df, "p_", "_s", None, ["k"]).columns == ["k", "p_b_s", "p_c_s"]
    assert affix_cols(df, "p_", cols=["b", "missing"]).columns == ["k", "p_b", "c"]
    with pytest.raises(ValueError):
        affix_cols(spark.createDataFrame([(1, 2)], "a int, x_a int"), "x_", cols=["a"])


def test_select_common_without_shared_names_keeps_the_row_count(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "a int")
    other = spark.createDataFrame([(1,)], "b int")
    out = select_common(df, other)
    assert out.columns == [] and out.count() == 3


def test_apply_and_text_edits(spark):
    # Made-up names for the test, one in decomposed Unicode.
    df = spark.createDataFrame([("  Lê Thu  ", "\tx "), (None, " y"), ("é ", "z")], "a string, b string")
    trimmed = trim_cols(df, ["a", "b"]).collect()
    assert [tuple(r) for r in trimmed] == [("Lê Thu", "\tx"), (None, "y"), ("é", "z")]
    upper = upper_cols(trimmed and df, ["a"]).collect()
    assert upper[0][0] == "  LÊ THU  " and upper[2][0] == "É "
    assert apply_cols(df, [], F.upper).collect() == df.collect()


def test_convert_to_int_fails_on_missing_or_malformed_values(spark):
    ok = spark.createDataFrame([(" 12 ", 20210701), ("-3", 1)], "ID string, mis_date int")
    assert [tuple(r) for r in convert_to_int(ok, ["ID", "mis_date"]).collect()] == [(12, 20210701), (-3, 1)]
    for bad in ["1.0", "", "99999999999999999999", "1e3"]:
        df = spark.createDataFrame([(bad, 1)], "ID string, mis_date int")
        with pytest.raises(PySparkException, match="ID"):
            convert_to_int(df, ["ID"]).collect()
    with pytest.raises(PySparkException, match="mis_date"):
        convert_to_int(spark.createDataFrame([("1", None)], "ID string, mis_date int"), ["mis_date"]).collect()


def test_bool_columns_and_their_quarantine(spark):
    df = spark.createDataFrame([("k1", "1", "yes"), ("k2", None, ""), ("k3", " 1", "Y")], "k string, f string, g string")
    parsed = parse_bool_cols(df, ["f", "g"], strict=False).collect()
    assert [tuple(r) for r in parsed] == [("k1", True, None), ("k2", False, False), ("k3", None, None)]
    bad = {(r["k"], r["column"], r["token"]) for r in invalid_flag_tokens(df, ["f", "g"]).collect()}
    assert bad == {("k1", "g", "yes"), ("k3", "f", " 1"), ("k3", "g", "Y")}


def test_squash_keeps_newest_with_tie_breakers(spark):
    df = spark.createDataFrame(
        [(1, "x", "20200101"), (1, "y", "20200102"), (2, "a", "20200101"), (2, "b", "20200101"), (3, "q", None)], "ID int, VALUE string, date string"
    )
    out = {r["ID"]: r["VALUE"] for r in squash(df, tie_breakers=[F.col("VALUE").desc()]).collect()}
    assert out == {1: "y", 2: "b", 3: "q"}
    assert "date" in squash(df, keep_version_col=True).columns
    oldest = {r["ID"]: r["VALUE"] for r in squash(df, descending=False, tie_breakers=[F.col("VALUE")]).collect()}
    assert oldest[1] == "x" and oldest[2] == "a"
    assert squash(df, version_col="missing").collect() == df.collect()


def test_version_ranges(spark):
    df = spark.createDataFrame([("c", dt.date(2020, 1, 1)), ("c", dt.date(2020, 3, 1)), ("d", dt.date(2020, 2, 1))], "k string, valid_from date")
    rows = {(r["k"], r["valid_from"]): (r["valid_to"], r["is_current"]) for r in version_ranges(df, "k").collect()}
    assert rows[("c", dt.date(2020, 1, 1))] == (dt.date(2020, 3, 1), False)
    assert rows[("c", dt.date(2020, 3, 1))] == (None, True)


def _scope_rows(spark):
    return spark.createDataFrame(
        [
            (dt.date(2020, 12, 31), 999, "X"), (dt.date(2020, 12, 31), 1000, "X"), (dt.date(2020, 12, 31), 1013, "X"),
            (dt.date(2020, 12, 31), 1014, "CARD-UNSEC"), (dt.date(2020, 12, 31), 1014, "OTHER"), (dt.date(2020, 12, 31), 1015, "X"),
            (dt.date(2021, 1, 1), 999, "X"), (dt.date(2021, 1, 1), 1014, "OTHER"), (dt.date(2021, 1, 1), 1999, "X"),
            (dt.date(2021, 1, 1), 2000, "X"), (dt.date(2021, 1, 1), None, "X"), (dt.date(2020, 12, 31), 1014, "card-unsec"),
        ],
        "mis_date_d date, sector_id int, t24_loan_code string",
    )


def test_scope_rule_follows_each_rows_date(spark):
    kept = {(r[0], r[1], r[2]) for r in effective_dated_filter(_scope_rows(spark), LOAN_SCOPE).collect()}
    assert kept == {
        (dt.date(2020, 12, 31), 1000, "X"), (dt.date(2020, 12, 31), 1013, "X"), (dt.date(2020, 12, 31), 1014, "CARD-UNSEC"),
        (dt.date(2021, 1, 1), 1014, "OTHER"), (dt.date(2021, 1, 1), 1999, "X"),
    }


def test_ytd_window_keeps_opening_and_has_no_upper_bound(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 30),), (dt.date(2020, 12, 31),), (dt.date(2021, 1, 1),), (dt.date(2022, 1, 1),)], "mis_date_d date")
    assert [r[0] for r in ytd_with_opening(df, "2021-07-31").orderBy("mis_date_d").collect()] == [
        dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2022, 1, 1)
    ]


def test_run_windows(spark):
    rows = [(dt.date(2021, 7, d), dt.datetime(2021, 7, d, 3)) for d in (1, 15, 31)] + [(dt.date(2021, 8, 1), None), (None, None)]
    df = spark.createDataFrame(rows, "mis_date_d date, etl_ts timestamp_ntz")

    def days(w):
        return sorted(r[0].day for r in run_window_filter(df, w).collect() if r[0])

    assert days(RunWindow("daily", "2021-07-15")) == [15]
    assert days(RunWindow("monthly", "2021-07-15")) == [1, 15, 31]
    assert run_window_filter(df, RunWindow("full_scan")).count() == 5
    assert days(RunWindow("daily", "2021-07-15", "2021-07-01", "2021-07-15")) == [1, 15]
    assert days(RunWindow("daily", "2021-07-15", "2021-07-15", "2021-07-01")) == []
    assert days(RunWindow("daily", None, None, None, dt.datetime(2021, 7, 15, 3), dt.datetime(2021, 7, 31, 3))) == [15]
    with pytest.raises(ValueError):
        run_window_filter(df, RunWindow("test", "2021-07-15"))
    with pytest.raises(ValueError):
        run_window_filter(df, RunWindow("daily", "2021-07-15", "2021-07-01", None))


def test_split_is_literal_and_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a**b*",), (None,), ("",), ("a.b",)], "s string")
    got = [r[0] for r in df.select(split_literal("s", "*")).collect()]
    assert got == [["a", "", "b", ""], None, [""], ["a.b"]]
    assert df.select(split_literal("s", ".")).collect()[3][0] == ["a", "b"]


def test_explode_aligned_pads_or_fails(spark):
    df = spark.createDataFrame([("k", ["d1", "d2"], ["1"]), ("e", [], [])], "id string, d array<string>, a array<string>")
    padded = [tuple(r) for r in explode_aligned(df, ["d", "a"], ["due", "amt"], keep=("id",), pad=True).collect()]
    assert padded == [("k", 1, "d1", "1"), ("k", 2, "d2", None)]
    with pytest.raises(PySparkException):
        explode_aligned(df, ["d", "a"], ["due", "amt"], keep=("id",)).collect()


def test_spines_never_count_down(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), dt.date(2020, 1, 2)), (2, dt.date(2020, 1, 3), dt.date(2020, 1, 1)), (3, dt.date(2019, 10, 1), dt.date(2020, 1, 1)), (4, dt.date(2020, 1, 31), dt.date(2020, 3, 1))],
        "id int, s date, e date",
    )
    days = [(r[0], r[1]) for r in date_spine(df, "s", "e", keep=("id",)).where("id <= 2").collect()]
    assert days == [(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 2))]
    months = {}
    for r in month_spine(df, "s", "e", keep=("id",)).collect():
        months.setdefault(r[0], []).append(r[1])
    assert months[3] == ["201910", "201911", "201912", "202001"] and months[4] == ["202001", "202002", "202003"] and 2 not in months
    assert day_range(spark, dt.date(2020, 1, 3), dt.date(2020, 1, 1)).count() == 0


def test_group_sum_drops_null_keys_and_totals_all_null_groups_to_zero(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), (None, "3"), ("b", None)], "k string, v string")
    out = {r[0]: float(r[1]) for r in group_sum(df, "k", F.col("v").cast("decimal(38,2)")).collect()}
    assert out == {"a": 3.0, "b": 0.0}


def _hist(spark, values, bins):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    return density_histogram(df, "x", bins).orderBy("bin").collect()


def test_histogram_cases(spark):
    h = _hist(spark, [0, 1, 2, 3, 4], 2)
    assert [r["density"] for r in h] == [0.2, 0.3]
    h = _hist(spark, [5, 5], 2)
    assert [(r["bin_lo"], r["bin_hi"], r["density"]) for r in h] == [(4.5, 5.0, 0.0), (5.0, 5.5, 2.0)]
    h = _hist(spark, [i / 10 for i in range(11)], 10)
    assert [r["count"] for r in h] == [1, 1, 2, 0, 1, 2, 1, 0, 1, 2]
    assert _hist(spark, [], 3) == []


def test_histogram_equals_numpy_on_random_values(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(100, 15, 437), 3)
    h = _hist(spark, list(values) + [None], 50)
    counts, edges = np.histogram(values, 50)
    dens, _ = np.histogram(values, 50, density=True)
    assert [r["count"] for r in h] == list(counts)
    assert np.allclose([r["bin_lo"] for r in h], edges[:-1]) and np.allclose([r["density"] for r in h], dens)
    assert abs(sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in h) - 1) < 1e-9


def test_normal_overlay_requires_positive_sigma(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    hist = density_histogram(df, "x", 2)
    rows = normal_overlay(hist, df, "x", mu=2.0, sigma=1.0).orderBy("bin").collect()
    assert abs(rows[0]["pdf_lo"] - 0.24197072451914337) < 1e-12
    with pytest.raises(ValueError):
        normal_overlay(hist, df, "x", sigma=0)
    same = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    with pytest.raises(PySparkException):
        normal_overlay(density_histogram(same, "x", 2), same, "x").collect()


def test_keyed_sampling_ignores_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 500).alias("k"), "id")
    a = {tuple(r) for r in sample_fraction_by_key(df, 0.1, 42, "k").collect()}
    b = {tuple(r) for r in sample_fraction_by_key(df.repartition(7), 0.1, 42, "k").collect()}
    assert a == b and 0 < len(a) < 2000
    assert sample_fraction_by_key(df, 1.0, 42, "k").count() == 2000 and sample_fraction_by_key(df, 0.0, 42, "k").count() == 0
    with pytest.raises(ValueError):
        sample_fraction_by_key(df, 1.5, 42, "k")
    exact = sample_exact_by_key(df, 10, 42, "k", [F.col("id")])
    assert exact.count() == 10 and {tuple(r) for r in exact.collect()} == {tuple(r) for r in sample_exact_by_key(df.repartition(5), 10, 42, "k", [F.col("id")]).collect()}
    assert sample_exact_by_key(df.limit(3), 10, 42, "k").count() == 3
    with pytest.raises(ValueError):
        sample_exact_by_key(df, -1, 42, "k")


def test_top_n_and_head(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 9.0), (4, 1.0)], "id int, v double")
    ranked = [tuple(r) for r in top_n(df, 3, [F.col("v").desc(), F.col("id")]).collect()]
    assert ranked == [(1, 2, 9.0), (2, 3, 9.0), (3, 1, 5.0)]
    assert head(df, 2, [F.col("id")]).count() == 2


def test_literal_rows_take_the_table_schema(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    out = add_rows(df, [("b", 2), ("a", 1)])
    assert out.count() == 3 and out.schema == df.schema
    assert add_rows(df, []).collect() == df.collect()
    with pytest.raises(ValueError):
        add_rows(df, [("c",)])
    with pytest.raises(Exception):
        add_rows(df, [("c", "not a number")])


def test_empty_clone_and_schema_checks(spark):
    df = spark.createDataFrame([("a", 1)], "k string, n int")
    empty = empty_clone(df)
    assert empty.count() == 0 and empty.schema == df.schema
    assert empty.unionByName(df).collect() == df.collect()
    assert expect_schema(df, spark.createDataFrame([(1, "a")], "n int, k string"))
    assert not expect_schema(df, spark.createDataFrame([("1", "a")], "n string, k string"))
    assert expect_schema(df, ["n", "k"]) and not expect_schema(df, ["K", "n"])
    with pytest.raises(TypeError):
        expect_schema(df, 5)
    assert missing_columns(df.select("k"), df) == ["n"]


def test_checked_union_reports_and_guards(spark):
    base = spark.createDataFrame([("a", 1, 2.0)], "k string, n int, x double")
    incoming = spark.createDataFrame([(3, "b")], "n int, k string")
    union, missing = checked_union(base, incoming)
    assert missing == ["x"] and [tuple(r) for r in union.collect()] == [("a", 1, 2.0), ("b", 3, None)]
    with pytest.raises(ValueError):
        checked_union(base, incoming, allow_missing=False)
    with pytest.raises(ValueError):
        checked_union(base, spark.createDataFrame([("b", "3")], "k string, n string"))
    with pytest.raises(ValueError):
        checked_union(base, spark.createDataFrame([("b", 3, 1.0, 1)], "k string, n int, x double, extra int"))


def test_exact_sample_takes_the_smallest_hashes(spark):
    from hashlib import md5

    rows = [(k % 1700, k) for k in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, id bigint")
    expected = sorted(rows, key=lambda r: (md5(f"7:{r[0]}".encode()).hexdigest(), r[1]))[:600]
    assert sorted(tuple(r) for r in sample_exact_by_key(df, 600, 7, "k", [F.col("id")]).collect()) == sorted(expected)
    assert sample_exact_by_key(df, 9000, 7, "k").count() == 5000


def test_operators_compose_with_transform(spark, sf01):
    from daybook.operators.columns import rename_cols, trim_cols
    from daybook.operators.versions import squash
    from daybook.sources.tables import table_path

    customers = (
        spark.read.parquet(table_path(sf01, "customer_versions"))
        .transform(trim_cols, ["ma_kh", "cus_name"])
        .transform(squash, primary_key="ma_kh", version_col="date")
        .transform(rename_cols, {"ma_kh": "cus_id"})
    )
    assert customers.columns[0] == "cus_id" and "date" not in customers.columns
    assert customers.count() == customers.select("cus_id").distinct().count()
