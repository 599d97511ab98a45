"""Reconciliation, arrears, mart, histories, sketches and identity groups: laws and plain Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.plans import balance_sketches, customers, history, mart, reconciliation
from daybook.sources.schemas import CUSTOMER_VERSIONS, LOAN_POSTINGS, LOAN_SNAPSHOTS, POSTING_TYPES, REPAYMENT_SCHEDULES
from daybook.sources.tables import read_table

UTC = dt.timezone.utc


def snapshot(loan, day, balance="100", sector=1001, load=1, customer="C1", branch="B1"):
    return (loan, dt.date.fromisoformat(day), sector, branch, customer, "TERM", balance, None, None, dt.datetime(2021, 9, load))


def posting(number, loan, day, amount, kind="REPAY"):
    at = dt.datetime.fromisoformat(day).replace(hour=3, tzinfo=UTC)
    return (number, loan, at, None, kind, amount, None, at)


def test_postings_explain_balance_changes(spark):
    """Made-up rows: uneven periods, a repeated posting, one before and one after all periods, missing and unreadable balances."""
    snapshots = spark.createDataFrame([
        snapshot(1, "2021-05-31", "1000.10"), snapshot(1, "2021-06-30", "900.05"), snapshot(1, "2021-07-01", "N/A"), snapshot(2, "2021-06-30", "50"), snapshot(1, "2021-06-30", "1", load=0 + 1),
        snapshot(1, "2021-06-30", "900.05", load=2), snapshot(3, "2021-05-31", "9" * 35),
    ], LOAN_SNAPSHOTS)
    postings = spark.createDataFrame([
        posting(1, 1, "2021-06-01", 100.05), posting(1, 1, "2021-06-01", 100.05), posting(2, 1, "2021-07-01", 5.0, "FEE"), posting(3, 1, "2021-05-31", 7.0), posting(4, 1, "2021-07-02", 7.0),
        posting(5, 4, "2021-06-15", 7.5, "DISB"), posting(6, 4, "2021-06-15", 7.5, "OTHER"), posting(7, 4, "2021-06-15", None, "DISB"),
    ], LOAN_POSTINGS)
    types = spark.createDataFrame([("REPAY", "", -1), ("DISB", "", 1), ("FEE", "", 0)], POSTING_TYPES)
    nets = reconciliation.posting_nets(postings, types, snapshots)
    rows = {(r.loan_id, str(r.mis_date_d)): r for r in reconciliation.posting_balance_reconciliation(snapshots, nets).collect()}
    assert {k: (r.net, r.prev_balance, r.balance, r.balance_change, r.gap) for k, r in rows.items()} == {
        (1, "2021-06-30"): (-100.05, 1000.10, 900.05, -100.05, 0.0),
        (1, "2021-07-01"): (0.0, 900.05, None, None, None),
        (2, "2021-06-30"): (0.0, 0.0, 50.0, 50.0, 50.0),
        (2, "2021-07-01"): (0.0, 50.0, 0.0, -50.0, -50.0),
        (3, "2021-06-30"): (0.0, 1e35, 0.0, -1e35, -1e35),
        (4, "2021-06-30"): (7.5, 0.0, 0.0, 0.0, -7.5),
    }
    assert reconciliation.postings_outside_periods(nets).first() == (2, 1)
    assert "NestedLoop" not in nets._jdf.queryExecution().toString()


def test_reconciliation_follows_each_loan_through_gaps(spark):
    """Made-up rows with repeated loads, missing loan ids, dates and load times, and loans that leave, return or only have postings."""
    rng = random.Random(3)
    dates = [dt.date(2021, 6, 1) + dt.timedelta(7 * k) for k in range(5)]
    loads = [(rng.choice([None, *range(12)]), rng.choice([None, *dates]), rng.choice(["N/A", None, "10", "20.5"]), rng.choice([None, 1, 2])) for _ in range(60)]
    loads = list({(loan, date, load): (loan, date, text, load) for loan, date, text, load in loads}.values()) * 2 + [(99, d, "1", 1) for d in dates]
    moves = [(k, rng.choice([None, *range(15)]), dates[0] + dt.timedelta(rng.randrange(-3, 32)), rng.choice([None, 1.5, 2.0])) for k in range(50)]
    snapshots = spark.createDataFrame([(loan, date, None, None, None, None, text, None, None, load and dt.datetime(2021, 9, load)) for loan, date, text, load in loads], LOAN_SNAPSHOTS)
    postings = spark.createDataFrame([posting(k, loan, day.isoformat(), amount) for k, loan, day, amount in moves], LOAN_POSTINGS)

    newest = {(loan, date): text for loan, date, text, load in sorted(loads, key=lambda r: r[3] or 0) if date and load}
    book = {(loan, date): None for loan, date, *_ in loads if date} | {k: float(v) if v and v != "N/A" else None for k, v in newest.items()}
    expected = {}
    for before, date in zip(dates, dates[1:]):
        inside = [(loan, amount) for _, loan, day, amount in moves if before < day <= date]
        for loan in {k[0] for k in book if k[1] in (before, date)} | {loan for loan, _ in inside}:
            expected[loan, date] = (before, -sum(amount or 0 for who, amount in inside if who == loan), book.get((loan, before), 0), book.get((loan, date), 0))
    nets = reconciliation.posting_nets(postings, spark.createDataFrame([("REPAY", "", -1)], POSTING_TYPES), snapshots)
    found = reconciliation.posting_balance_reconciliation(snapshots, nets.checkpoint())
    rows = found.collect()
    assert {(r.loan_id, r.mis_date_d): (r.prev_date, r.net, r.prev_balance, r.balance) for r in rows} == expected and len(rows) == len(expected)
    # The totals of postings are final: no balance may need room for sums of them.
    assert "sum(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_arrears_settle_the_oldest_instalments_first(spark):
    """Made-up schedules and payments: part payment, overpayment, none, several instalments on one day, gaps in amounts."""
    rng = random.Random(8)
    captured, day = dt.date(2021, 7, 1), dt.date(2021, 8, 31)
    schedules, postings, expected = [], [], {}
    for loan in range(40):
        due = sorted(dt.date(2021, 6, 25) + dt.timedelta(rng.randrange(90)) for _ in range(rng.randrange(1, 9)))
        amounts = [rng.choice(["10.10", "20", "5.5", "", "0E100"]) for _ in due]
        schedules.append((f" {loan}", "*".join(d.strftime("%Y%m%d") for d in due), "*".join(amounts), 20210701))
        paid = 0
        for k in range(rng.randrange(4)):
            on, amount = dt.date(2021, 6, 28) + dt.timedelta(rng.randrange(70)), rng.choice([505, 1010, 2500])
            postings += [posting(100 * loan + k, loan, on.isoformat(), amount / 100)] * 2
            paid += amount if captured < on <= day else 0
        counted = [(d, round(100 * float(a or 0))) for d, a in zip(due, amounts) if captured < d < day]
        if not counted:
            continue
        left, unpaid = paid, None
        for d in sorted({d for d, _ in counted}):
            left -= sum(a for e, a in counted if e == d)
            if left < 0 and unpaid is None:
                unpaid = d
        total = sum(a for _, a in counted)
        expected[str(loan)] = (total / 100, paid / 100, max(total - paid, 0) / 100, unpaid, (day - unpaid).days if unpaid else 0)
    found = reconciliation.loan_arrears(spark.createDataFrame(schedules, REPAYMENT_SCHEDULES), spark.createDataFrame(postings, LOAN_POSTINGS))
    assert {r.id: tuple(r)[1:] for r in found.collect()} == expected
    assert len({bool(e[2]) for e in expected.values()}) == 2


def test_one_date_of_the_mart_is_replaced_alone(spark, sf001, tmp_path):
    whole = mart.loan_mart_from_tables(spark, sf001)
    path = str(tmp_path / "mart")
    stored = mart.write_loan_mart(whole, path)
    before = {tuple(r) for r in stored.collect()}
    assert stored.select("mis_date_d", "loan_id").distinct().count() == stored.count() == len(before)
    day = "2021-08-31"
    mart.write_loan_mart(whole.withColumn("eop", F.lit(-1.0)), path, day)
    after = {tuple(r) for r in mart.read_loan_mart(spark, path).collect()}
    assert {r for r in after if str(r[0]) != day} == {r for r in before if str(r[0]) != day}
    assert {r[-1] for r in after if str(r[0]) == day} == {-1.0}
    with pytest.raises(ValueError, match="no rows"):
        mart.write_loan_mart(whole, path, "1999-01-01")


def test_stretches_give_back_the_dates_in_scope(spark, sf001):
    snapshots = read_table(spark, sf001, "loan_snapshots")
    dates = sorted(r[0] for r in snapshots.select("mis_date_d").distinct().collect())
    scoped = {(r.loan_id, r.mis_date_d) for r in history.snapshot_dedup_latest_load(snapshots).where(history.in_scope()).collect()}
    covered = [(r.loan_id, d) for r in history.scope_periods(snapshots).collect() for d in dates if r.first_date <= d <= r.last_date]
    assert len(covered) == len(set(covered)) and set(covered) == scoped


@pytest.mark.parametrize("day", ["2020-12-31", "2021-06-15", "2021-08-31"])
def test_change_log_rebuilds_the_book(spark, sf001, day):
    snapshots = read_table(spark, sf001, "loan_snapshots")
    book = history.snapshot_dedup_latest_load(snapshots.where(F.col("mis_date_d") == F.lit(day).cast("date"))).select("loan_id", *[F.col(c).cast("string") for c in history.LOGGED])
    rebuilt = history.book_on(history.snapshot_change_log(snapshots), day)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, book.collect()), key=repr) != []


def test_change_log_of_odd_rows(spark):
    """Made-up rows with repeated loads, missing loan ids, dates and values, and loans that leave and return."""
    rng = random.Random(4)
    dates = [dt.date(2021, 6, 1) + dt.timedelta(9 * k) for k in range(5)]
    days = [None, dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    loads = {}
    for _ in range(70):
        loan, date, load = rng.choice([None, *range(12)]), rng.choice([None, *dates]), rng.choice([1, 2])
        loads[loan, date, load] = (rng.choice([None, 1, 2]), *[rng.choice([None, "", "a", "a ", "A"]) for _ in range(4)], rng.choice(days), rng.choice(days))
    loads |= {(99, date, 1): (1, "b", "c", "t", "1", None, None) for date in dates}
    rows = [(loan, date, *values, dt.datetime(2021, 9, load)) for (loan, date, load), values in loads.items()]
    book = {(loan, date): [None if v is None else str(v) for v in values] for (loan, date, load), values in sorted(loads.items(), key=lambda r: r[0][2])}

    expected = set()
    for before, date in zip([None, *dates], dates):
        for loan in {k[0] for k in book}:
            old, new = book.get((loan, before)) if before else None, book.get((loan, date))
            change = "CHANGED" if old and new else "NEW" if new else "GONE"
            pairs = zip(history.LOGGED, old or [None] * 7, new or [None] * 7) if old or new else []
            expected |= {(loan, date, c, change, a, b) for c, a, b in pairs if a != b or change != "CHANGED"}
    log = history.snapshot_change_log(spark.createDataFrame(rows * 2, LOAN_SNAPSHOTS))
    found = [tuple(r) for r in log.collect()]
    assert set(found) == expected and len(found) == len(expected)
    # The calendar is joined after the rows were shuffled to their loan's window, not sent along with them.
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") < plan.index("Window ")


def test_sketches_stay_within_their_limits(spark, sf01, tmp_path):
    snapshots, path = read_table(spark, sf01, "loan_snapshots"), str(tmp_path / "sketches")
    balance_sketches.store_sketches(snapshots, path)
    empty = ("1999-01-01", "1999-12-31")
    found = {str(r.range_start): r for r in balance_sketches.sketch_rollup(spark, path, [*balance_sketches.RANGES, empty]).collect()}
    assert tuple(found["1999-01-01"])[2:] == (0, None, None, None, 0)
    for start, end in balance_sketches.RANGES:
        rows = snapshots.where(F.col("mis_date_d").between(F.lit(start), F.lit(end)) & F.col("sector_id").between(1000, 1999))
        values = sorted(r[0] for r in rows.select(balance_sketches.read_money_double("du_no_cuoi_ky")).where(F.col("du_no_cuoi_ky").isNotNull()).collect() if r[0] is not None)
        row, n = found[str(start)], len(values)
        assert row.n == n
        for q in (50, 90, 99):
            value, wanted = row[f"p{q}"], -(-q * n // 100)
            positions = [k for k, v in enumerate(values, 1) if v == value]
            assert positions and positions[0] - 0.01 * n <= wanted <= positions[-1] + 0.01 * n
        exact = rows.select(F.trim("ma_kh")).distinct().where(F.trim("ma_kh").isNotNull()).count()
        assert abs(row.customers - exact) <= max(1, 0.05 * exact)
    day = snapshots.where("mis_date_d = DATE'2021-08-31'").limit(5)
    balance_sketches.store_sketches(day, path)
    changed = balance_sketches.sketch_rollup(spark, path, [("2021-08-31", "2021-08-31"), balance_sketches.RANGES[0]]).orderBy("range_start").collect()
    assert changed[0].n == found["2021-06-01"].n and changed[1].n <= 5


def test_customers_are_grouped_through_chains_and_shared_phones(spark):
    """Made-up customers: random shared values, a long chain, and a phone that many share."""
    rng = random.Random(6)
    rows = [(f" C{k}" if k % 7 else f"C{k}", f"I{rng.randrange(300)}" if k % 3 else None, rng.choice([f"P{rng.randrange(400)} ", "", " ", None])) for k in range(250)]
    rows += [(f"K{k:03}", f"chain{k // 2}", f"chain{(k + 1) // 2}") for k in range(60)] + [(f"H{k:04}", None, "0900") for k in range(2000)] + rows[:20]
    group = {r[0].strip(): r[0].strip() for r in rows}
    find = lambda c: c if group[c] == c else find(group[c])
    holders = {}
    for code, *values in rows:
        for kind, value in enumerate(values):
            if value and value.strip():
                a, b = find(code.strip()), find(holders.setdefault((kind, value.strip()), code.strip()))
                group[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for code in group:
        members[find(code)].append(code)
    expected = {(c, root, len(all_of)) for root, all_of in members.items() for c in all_of}
    table = spark.createDataFrame([(c, None, None, i, p, None, None, None, "20210101") for c, i, p in rows], CUSTOMER_VERSIONS)
    assert {tuple(r) for r in customers.customer_identity_groups(table).collect()} == expected
