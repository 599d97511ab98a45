"""Restated, average and outlying balances on small made-up snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from daybook.plans.balances import balance_outliers, balance_restatement, loan_average_balance

SCHEMA = "loan_id bigint, mis_date_d date, etl_ts timestamp, sector_id int, t24_loan_code string, ma_cn_pgd string, du_no_cuoi_ky string"


def snapshots(spark, rows):
    """Rows of loan, reporting date, days until loaded, branch and balance."""
    made = [(loan, day, dt.datetime.combine(day, dt.time()) + dt.timedelta(days=late), 1500, "X", branch, balance) for loan, day, late, branch, balance in rows]
    return spark.createDataFrame(made, SCHEMA)


def test_late_loads_restate_published_figures(spark):
    day = dt.date(2021, 3, 1)
    rows = [(1, day, 1, "a", "10.10"), (1, day, 2, " b", "10.30"), (2, day, 1.999, "A ", "5"), (3, day, 3, None, "n/a")]
    found = {r.branch_code: tuple(r)[2:] for r in balance_restatement(snapshots(spark, rows)).collect()}
    assert found == {"A": (2, 1, 15.1, 5.0, -10.1), "B": (0, 1, 0.0, 10.3, 10.3), None: (0, 1, 0.0, 0.0, 0.0)}


def test_averages_match_a_day_by_day_loop(spark):
    dates = [dt.date(2021, 1, 31), dt.date(2021, 3, 15), dt.date(2021, 3, 16), dt.date(2021, 3, 20)]
    texts = {1: ["100", "1e2", "x", "40"], 2: ["7", None, None, None], 3: [None, "9" * 40, None, "1"]}
    absent = {(2, 1), (2, 2), (2, 3), (3, 0), (3, 2)}
    rows = [(loan, day, 1, "a", texts[loan][k]) for loan in texts for k, day in enumerate(dates) if (loan, k) not in absent]
    expected = {}
    for loan in texts:
        for n in range((dates[-1] - dates[0]).days + 1):
            day = dates[0] + dt.timedelta(days=n)
            k = max(k for k, start in enumerate(dates) if start <= day)
            month = expected.setdefault((loan, day.strftime("%Y%m")), [0, 0, 0.0, False])
            text = "0" if (loan, k) in absent else texts[loan][k]
            month[3] |= (loan, k) not in absent
            month[text == "x"] += 1
            month[2] += 0 if text == "x" else float(text)
    found = {(r.loan_id, r.month): (r.days, r.unreadable_days, r.average_eop) for r in loan_average_balance(snapshots(spark, rows)).collect()}
    assert found == {key: (days, bad, pytest.approx(total / days)) for key, (days, bad, total, reported) in expected.items() if reported}


def test_outliers_are_measured_by_the_lower_median(spark):
    days = [dt.date(2021, 1, k) for k in range(1, 7)]
    balances = {1: ["3", "0.07", "7", "7.01", "0", "-5"], 2: ["1234567.89", "123456789", "123456789.01"], 3: ["1e40", "1", "1"], 4: ["900"]}
    rows = [(loan, days[k], 1, "a", text) for loan, texts in balances.items() for k, text in enumerate(texts)]
    found = {(r.loan_id, r.balance): (r.usual_balance, r.ratio) for r in balance_outliers(snapshots(spark, rows)).collect()}
    assert found == {(3, 1e40): (1.0, 1e40)}
    more = [(5, days[k], 1, "a", text) for k, text in enumerate(["0.07", "0.07", "7", "7.01"])]
    assert [(r.mis_date_d, r.usual_balance) for r in balance_outliers(snapshots(spark, more)).collect()] == [(days[3], 0.07)]
    assert balance_outliers(snapshots(spark, rows).limit(0)).count() == 0
