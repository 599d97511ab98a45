"""Run settings: parsing submitted run requests into typed settings with a
quarantine, the reporting-date window each request covers, and running a job
over the rows its settings select.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import parse_date_text, parse_timestamp_text
from daybook.functions.flags import FALSE_TOKENS, TRUE_TOKENS
from daybook.operators.filters import RUN_MODES, RunWindow, run_window_filter, time_range
from daybook.sources.store import write_report
from daybook.sources.tables import read_table

TYPED_COLUMNS = (
    "request_id", "job_name", "run_mode", "run_date", "start_date", "end_date",
    "start_time", "end_time", "rewrite_date_window", "regenerate_id",
)


def parse_run_dates(requests: DataFrame, strict: bool = True) -> DataFrame:
    """Each request's run date text and the date it names (``yyyy-MM-dd`` or ``yyyyMMdd``)."""
    return requests.select(
        "request_id",
        F.col("run_date").alias("run_date_text"),
        parse_date_text("run_date", strict=strict, name="run_date").alias("run_date"),
    )


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient parse: text that is not a real padded date gives NULL."""
    return parse_run_dates(read_table(spark, tables_dir, "run_requests"), strict=False)


PARSE_DATES_SQL = """
SELECT request_id, run_date AS run_date_text,
       CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(run_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(run_date, '[0-9]{8}') THEN TRY_CAST(try_strptime(run_date, '%Y%m%d') AS DATE) END AS run_date
FROM run_requests
"""


def _absent(c: Column) -> Column:
    return c.isNull() | (c == "")


def _check(column: str, failed: Column, reason: str) -> Column:
    return F.struct(F.lit(column).alias("column"), F.lit(reason).alias("reason"), F.coalesce(failed, F.lit(False)).alias("failed"))


def validate_run_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed settings of valid requests, and ``(request_id, column, reason)`` for each failed check.

    Matching is exact (no trimming or case folding). Empty or NULL values take
    their defaults: daily mode, the day before the request's date, a one-day
    rewrite window, no regeneration. A range with only one end is invalid; a
    reversed range is valid.
    """
    c = F.col
    mode = F.when(_absent(c("run_mode")), F.lit("daily")).otherwise(c("run_mode"))
    run_date = F.when(_absent(c("run_date")), F.date_sub(F.to_date(c("requested_at")), 1)).otherwise(
        parse_date_text("run_date", strict=False)
    )
    start_date = F.when(~_absent(c("start_date")), parse_date_text("start_date", strict=False))
    end_date = F.when(~_absent(c("end_date")), parse_date_text("end_date", strict=False))
    start_time = F.when(~_absent(c("start_time")), parse_timestamp_text("start_time"))
    end_time = F.when(~_absent(c("end_time")), parse_timestamp_text("end_time"))
    window_text = c("rewrite_date_window")
    window = F.when(_absent(window_text), F.lit(1)).when(window_text.rlike(r"\A[0-9]+\z"), window_text.try_cast("int"))
    regenerate = F.when(c("regenerate_id").isin(*TRUE_TOKENS), F.lit(True)).when(
        c("regenerate_id").isNull() | c("regenerate_id").isin(*FALSE_TOKENS), F.lit(False)
    )
    typed = requests.select(
        "request_id",
        "job_name",
        mode.alias("run_mode"),
        run_date.alias("run_date"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        window.alias("rewrite_date_window"),
        regenerate.alias("regenerate_id"),
        *[c(x).alias(f"_raw_{x}") for x in ("run_mode", "run_date", "start_date", "end_date", "start_time", "end_time")],
    )
    checks = F.array(
        _check("run_mode", ~c("run_mode").isin(*RUN_MODES), "unknown run mode"),
        _check("run_date", c("run_date").isNull(), "not a real date in yyyy-MM-dd or yyyyMMdd form"),
        _check("start_date", ~_absent(c("_raw_start_date")) & c("start_date").isNull(), "not a real date in yyyy-MM-dd or yyyyMMdd form"),
        _check("end_date", ~_absent(c("_raw_end_date")) & c("end_date").isNull(), "not a real date in yyyy-MM-dd or yyyyMMdd form"),
        _check("start_date", _absent(c("_raw_start_date")) != _absent(c("_raw_end_date")), "date range has only one end"),
        _check("start_time", ~_absent(c("_raw_start_time")) & c("start_time").isNull(), "not a real time in yyyy-MM-dd HH:mm:ss form"),
        _check("end_time", ~_absent(c("_raw_end_time")) & c("end_time").isNull(), "not a real time in yyyy-MM-dd HH:mm:ss form"),
        _check("start_time", _absent(c("_raw_start_time")) != _absent(c("_raw_end_time")), "time range has only one end"),
        _check("rewrite_date_window", c("rewrite_date_window").isNull() | (c("rewrite_date_window") < 1), "not a whole number of days of at least 1"),
        _check("regenerate_id", c("regenerate_id").isNull(), "not a flag token"),
    )
    with_problems = typed.withColumn("_problems", F.filter(checks, lambda s: s["failed"]))
    valid = with_problems.where(F.size("_problems") == 0).select(*TYPED_COLUMNS)
    quarantine = with_problems.where(F.size("_problems") > 0).select(
        "request_id", F.explode("_problems").alias("_p")
    ).select("request_id", "_p.column", "_p.reason")
    return valid, quarantine


def run_request_validate_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed settings of the valid requests; the others go to a quarantine table with the reason."""
    valid, quarantine = validate_run_requests(read_table(spark, tables_dir, "run_requests"))
    write_report(quarantine, "request-quarantine", quarantine_path)
    return valid


def run_request_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_run_requests(read_table(spark, tables_dir, "run_requests"))[1]


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
    )


def _sql_time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
    )


_TYPED_REQUESTS_SQL = f"""
SELECT request_id, job_name,
  CASE WHEN run_mode IS NULL OR run_mode = '' THEN 'daily' ELSE run_mode END AS run_mode,
  CASE WHEN run_date IS NULL OR run_date = '' THEN CAST(requested_at AS DATE) - 1 ELSE {_sql_date('run_date')} END AS run_date,
  CASE WHEN start_date <> '' THEN {_sql_date('start_date')} END AS start_date,
  CASE WHEN end_date <> '' THEN {_sql_date('end_date')} END AS end_date,
  CASE WHEN start_time <> '' THEN {_sql_time('start_time')} END AS start_time,
  CASE WHEN end_time <> '' THEN {_sql_time('end_time')} END AS end_time,
  CASE WHEN rewrite_date_window IS NULL OR rewrite_date_window = '' THEN 1
       WHEN regexp_full_match(rewrite_date_window, '[0-9]{{1,9}}') THEN CAST(rewrite_date_window AS INT) END AS rewrite_date_window,
  CASE WHEN regenerate_id IN ('True', 'TRUE', 'true', '1') THEN TRUE
       WHEN regenerate_id IS NULL OR regenerate_id IN ('False', 'FALSE', 'false', '0', '') THEN FALSE END AS regenerate_id,
  COALESCE(start_date, '') = '' AS no_sd, COALESCE(end_date, '') = '' AS no_ed,
  COALESCE(start_time, '') = '' AS no_st, COALESCE(end_time, '') = '' AS no_et
FROM run_requests
"""

RUN_REQUEST_VALIDATE_SQL = f"""
SELECT request_id, job_name, run_mode, run_date, start_date, end_date, start_time, end_time, rewrite_date_window, regenerate_id
FROM ({_TYPED_REQUESTS_SQL})
WHERE run_mode IN ('daily', 'monthly', 'full_scan') AND run_date IS NOT NULL
  AND (no_sd OR start_date IS NOT NULL) AND (no_ed OR end_date IS NOT NULL) AND no_sd = no_ed
  AND (no_st OR start_time IS NOT NULL) AND (no_et OR end_time IS NOT NULL) AND no_st = no_et
  AND rewrite_date_window >= 1 AND regenerate_id IS NOT NULL
"""


def request_windows(valid: DataFrame) -> DataFrame:
    """Reporting-date window of each valid request: explicit dates, else by mode (full scan: NULL, NULL)."""
    c = F.col
    explicit = c("start_date").isNotNull()
    ws = (
        F.when(explicit, c("start_date"))
        .when(c("run_mode") == "daily", c("run_date"))
        .when(c("run_mode") == "monthly", F.trunc(c("run_date"), "month"))
    )
    we = (
        F.when(explicit, c("end_date"))
        .when(c("run_mode") == "daily", c("run_date"))
        .when(c("run_mode") == "monthly", F.last_day(c("run_date")))
    )
    return valid.select("request_id", "run_mode", ws.alias("window_start"), we.alias("window_end"))


def run_request_coverage(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each valid request's reporting-date window and the snapshot rows inside it.

    Snapshots are first reduced to a count per reporting date (one map-side
    combined aggregation, whose shuffle also feeds the full-scan total). Each
    request's window is expanded into its days and equi-joined with those
    counts, so no request is paired with raw rows and no non-equi join is
    needed.
    """
    valid, _ = validate_run_requests(requests)
    windows = request_windows(valid)
    per_date = snapshots.groupBy("mis_date_d").agg(F.count(F.lit(1)).alias("_rows"))
    total = per_date.agg(F.coalesce(F.sum("_rows"), F.lit(0))).scalar()
    days = windows.where(F.col("window_start").isNotNull()).select(
        "request_id",
        F.explode(F.when(F.col("window_start") <= F.col("window_end"), F.sequence("window_start", "window_end", F.expr("INTERVAL 1 DAY")))).alias(
            "mis_date_d"
        ),
    )
    counted = days.join(per_date, "mis_date_d").groupBy("request_id").agg(F.sum("_rows").alias("_in"))
    out = windows.join(counted, "request_id", "left")
    rows = F.when(F.col("run_mode").eqNullSafe("full_scan") & F.col("window_start").isNull(), total).otherwise(F.coalesce("_in", F.lit(0)))
    return out.select("request_id", "run_mode", "window_start", "window_end", rows.cast("bigint").alias("snapshot_rows"))


def run_request_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_request_coverage(read_table(spark, tables_dir, "run_requests"), read_table(spark, tables_dir, "loan_snapshots"))


RUN_REQUEST_COVERAGE_SQL = f"""
WITH v AS ({RUN_REQUEST_VALIDATE_SQL}),
w AS (SELECT request_id, run_mode,
        CASE WHEN start_date IS NOT NULL THEN start_date WHEN run_mode = 'daily' THEN run_date
             WHEN run_mode = 'monthly' THEN CAST(date_trunc('month', run_date) AS DATE) END AS window_start,
        CASE WHEN start_date IS NOT NULL THEN end_date WHEN run_mode = 'daily' THEN run_date
             WHEN run_mode = 'monthly' THEN last_day(run_date) END AS window_end FROM v)
SELECT request_id, run_mode, window_start, window_end,
  CASE WHEN window_start IS NULL THEN (SELECT count(*) FROM loan_snapshots)
       ELSE (SELECT count(*) FROM loan_snapshots s WHERE s.mis_date_d BETWEEN w.window_start AND w.window_end) END AS snapshot_rows
FROM w
"""


def run_window_filter_job(
    spark: SparkSession,
    tables_dir: str,
    run_mode: str = "daily",
    run_date: dt.date | str = dt.date(2021, 7, 31),
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    start_time: dt.datetime | None = None,
    end_time: dt.datetime | None = None,
) -> DataFrame:
    window = RunWindow(run_mode, run_date, start_date, end_date, start_time, end_time)
    return run_window_filter(read_table(spark, tables_dir, "loan_snapshots"), window)


RUN_WINDOW_FILTER_SQL = "SELECT * FROM loan_snapshots WHERE mis_date_d = DATE '2021-07-31'"


# ---------------------------------------------------------------- config-driven runs


def request_settings(requests: DataFrame, request_id: int | None = None, job_name: str | None = None) -> dict:
    """Typed settings of one valid request: the given id, else the latest valid request (of ``job_name``)."""
    valid, _ = validate_run_requests(requests)
    if request_id is not None:
        valid = valid.where(F.col("request_id") == F.lit(int(request_id)))
    elif job_name is not None:
        valid = valid.where(F.col("job_name") == F.lit(job_name))
    ordered = valid.join(requests.select("request_id", "requested_at"), "request_id").orderBy(
        F.col("requested_at").desc(), F.col("request_id").desc()
    )
    row = ordered.select(*TYPED_COLUMNS).first()
    if row is None:
        raise ValueError("no valid run request matches")
    return row.asDict()


def window_of(settings: dict) -> RunWindow:
    """The run window of typed settings.

    Explicit times or dates win. Otherwise a daily run with a rewrite window
    of N days covers the N days ending on the run date.
    """
    start, end = settings["start_date"], settings["end_date"]
    days = settings.get("rewrite_date_window") or 1
    if settings["run_mode"] == "daily" and start is None and settings["start_time"] is None and days > 1:
        start, end = settings["run_date"] - dt.timedelta(days=days - 1), settings["run_date"]
    return RunWindow(settings["run_mode"], settings["run_date"], start, end, settings["start_time"], settings["end_time"])


def run_job(spark: SparkSession, tables_dir: str, settings: dict) -> DataFrame:
    """Run the job a request names over the rows its settings select.

    Snapshot-based daily jobs take the run window's rows; year-to-date and
    distribution jobs take the run date; versioned sources take the captures
    up to the window's end (all of them for a full scan), and from the start of
    an explicit date range. A range that the job
    cannot apply is refused.
    """
    from daybook.plans.collateral import typed_collateral
    from daybook.plans.customers import customer_refresh
    from daybook.plans.lending import branch_balance_distribution, clean_columns, loan_ytd_extract
    from daybook.plans.schedules import schedule_refresh

    job = settings["job_name"]
    window = window_of(settings)
    lo, hi = window.date_bounds() if window.start_time is None else (None, None)

    if window.start_time is not None and job not in ("loan_daily_clean", "collateral_ingest"):
        raise ValueError(f"{job} reads dated rows and cannot run over a time range")
    if window.start_date is not None and job in ("loan_ytd_extract", "branch_balance_distribution"):
        raise ValueError(f"{job} runs for one run date and cannot run over a date range")

    def snaps() -> DataFrame:
        return read_table(spark, tables_dir, "loan_snapshots")

    if job == "loan_daily_clean":
        rows = run_window_filter(snaps(), window).where(F.col("sector_id").between(1000, 1999))
        return clean_columns(rows.withColumn("snapshot_date", F.col("mis_date_d")), keep=("snapshot_date",)).select(
            "snapshot_date", "branch_code", "cus_id", "eop", "product_code"
        )
    if job == "loan_ytd_extract":
        return loan_ytd_extract(snaps(), settings["run_date"])
    if job == "branch_balance_distribution":
        return branch_balance_distribution(snaps(), settings["run_date"])
    if job == "customer_refresh":
        captures = read_table(spark, tables_dir, "customer_versions")
        if hi is not None:
            captures = captures.where(F.col("date") <= F.lit(hi.strftime("%Y%m%d")))
        if settings["start_date"] is not None:
            captures = captures.where(F.col("date") >= F.lit(lo.strftime("%Y%m%d")))
        return customer_refresh(captures)
    if job == "schedule_refresh":
        captures = read_table(spark, tables_dir, "repayment_schedules")
        if hi is not None:
            captures = captures.where(F.col("mis_date") <= F.lit(int(hi.strftime("%Y%m%d"))))
        from_key = int(lo.strftime("%Y%m%d")) if lo is not None else 0
        return schedule_refresh(captures, from_key)[0]
    if job == "collateral_ingest":
        docs = read_table(spark, tables_dir, "collateral_docs")
        if window.start_time is not None:
            docs = docs.where(time_range("captured_at", window.start_time, window.end_time, wall_clock=False))
        elif hi is not None:
            from daybook.functions.dates import business_date

            docs = docs.where(business_date("captured_at", "Asia/Saigon").between(F.lit(lo), F.lit(hi)))
        return typed_collateral(docs)[0]
    raise ValueError(f"no job named {job!r}")


def config_driven_run(spark: SparkSession, tables_dir: str, request_id: int | None = None, job_name: str | None = "loan_daily_clean") -> DataFrame:
    """Read the run settings of a submitted request and run the job it names."""
    settings = request_settings(read_table(spark, tables_dir, "run_requests"), request_id, job_name if request_id is None else None)
    return run_job(spark, tables_dir, settings)
