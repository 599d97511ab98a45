"""The command line runs a job over a table folder and writes its result."""

from __future__ import annotations

from daybook.cli import JOBS, main, parse_params


def test_params_are_typed():
    assert parse_params(["run_date=2021-07-31", "bins=20", "p=0.5"]) == {"run_date": "2021-07-31", "bins": 20, "p": 0.5}


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0 and "branch_ytd_balance" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["run", "branch_balance_distribution", "--tables", sf001, "--out", out, "--param", "bins=10"]) == 0
    assert spark.read.parquet(out).count() == 10
    assert len(JOBS) >= 60


def test_recommended_settings_fill_gaps_only(spark):
    from daybook.session import RECOMMENDED_CONF, build_session

    same = build_session("daybook-tests", extra={"spark.sql.shuffle.partitions": "8"})
    assert same is spark
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "spark.sql.streaming.stateStore.providerClass" in RECOMMENDED_CONF


def test_daily_clean_reports_its_counts(spark, sf01, tmp_path, capsys):
    out = str(tmp_path / "clean")
    assert main(["run", "loan_daily_clean", "--tables", sf01, "--out", out, "--param", "run_date=2021-07-31"]) == 0
    printed = capsys.readouterr().out
    assert "rows read:" in printed and f"rows kept: {spark.read.parquet(out).count()}," in printed
