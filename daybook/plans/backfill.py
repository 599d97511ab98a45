"""Backfill of the daily loan clean-up over a date range, resumable after a stop.

Each day's clean-up result lands in its own ``snapshot_date`` partition of a
Parquet store. Days are processed in batches of ``days_per_job`` consecutive
days: one Spark job per batch runs the daily clean-up for each of its days and
replaces exactly those day partitions (dynamic partition overwrite), so a
batch that dies half-way leaves no partial day behind and simply runs again.
After each batch commits, its days and their row counts are appended to a
manifest (``_done`` inside the store, ignored by readers); a restarted run
skips the days listed there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.operators.filters import as_date, code_between
from daybook.plans.lending import SECTOR_HI, SECTOR_LO, clean_columns
from daybook.sources.schemas import flat_schema
from daybook.sources.store import new_work_dir, path_exists, write_partitioned
from daybook.sources.tables import read_table

STORE_SCHEMA = flat_schema(("branch_code", "string"), ("cus_id", "string"), ("eop", "double"), ("product_code", "string"), ("snapshot_date", "date"))
MANIFEST_SCHEMA = flat_schema(("day", "date"), ("rows_read", "bigint"), ("rows_kept", "bigint"))
OUTPUT_COLUMNS = ("snapshot_date", "branch_code", "cus_id", "eop", "product_code")


def _manifest_path(store_path: str) -> str:
    return store_path.rstrip("/") + "/_done"


def finished_days(spark: SparkSession, store_path: str) -> DataFrame:
    """Days already written, with the rows read and kept for each."""
    path = _manifest_path(store_path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The backfill store read back in its column order."""
    return spark.read.schema(STORE_SCHEMA).option("basePath", store_path).parquet(store_path).select(*OUTPUT_COLUMNS)


def backfill_daily_clean(
    spark: SparkSession,
    snapshots: DataFrame,
    store_path: str,
    start_date: dt.date | str = dt.date(2021, 6, 1),
    end_date: dt.date | str = dt.date(2021, 8, 31),
    days_per_job: int = 31,
    max_batches: int | None = None,
) -> DataFrame:
    """Run the daily clean-up for every missing day of ``[start_date, end_date]``.

    ``max_batches`` stops after that many batches, as a stop would; running
    again completes the rest. A reversed range does nothing. Returns the
    per-day report (``day, rows_read, rows_kept``) of all finished days.
    """
    lo, hi = as_date(start_date), as_date(end_date)
    if days_per_job < 1:
        raise ValueError("days_per_job must be at least 1")
    wanted = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    done = {r[0] for r in finished_days(spark, store_path).where(F.col("day").between(lo, hi)).select("day").collect()} if wanted else set()
    todo = [d for d in wanted if d not in done]
    batches = [todo[i : i + days_per_job] for i in range(0, len(todo), days_per_job)]
    if max_batches is not None:
        batches = batches[:max_batches]
    for days in batches:
        _run_batch(spark, snapshots, store_path, days)
    return finished_days(spark, store_path)


def _run_batch(spark: SparkSession, snapshots: DataFrame, store_path: str, days: list[dt.date]) -> None:
    """One job: clean the batch's days into their partitions while observing per-day counts."""
    in_sector = code_between("sector_id", SECTOR_LO, SECTOR_HI)
    metrics = []
    for i, d in enumerate(days):
        on_day = F.col("mis_date_d") == F.lit(d)
        metrics += [F.count_if(on_day).alias(f"read_{i}"), F.count_if(on_day & in_sector).alias(f"kept_{i}")]
    counts = Observation(f"backfill-{days[0]}")
    rows = snapshots.where(F.col("mis_date_d").isin(days)).observe(counts, *metrics)
    cleaned = clean_columns(rows.where(in_sector).withColumn("snapshot_date", F.col("mis_date_d")), keep=("snapshot_date",))
    write_partitioned(cleaned.select(*STORE_SCHEMA.fieldNames()), store_path, "snapshot_date", mode="overwrite", dynamic=True)
    seen = counts.get
    report = [(d, int(seen.get(f"read_{i}", 0)), int(seen.get(f"kept_{i}", 0))) for i, d in enumerate(days)]
    spark.createDataFrame(report, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest_path(store_path))


def backfill_daily_clean_job(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | str = dt.date(2021, 6, 1),
    end_date: dt.date | str = dt.date(2021, 8, 31),
    store_path: str | None = None,
) -> DataFrame:
    """Backfill into ``store_path`` (default: a new folder under the shared work folder); returns the store."""
    path = store_path or new_work_dir(spark, "backfill")
    backfill_daily_clean(spark, read_table(spark, tables_dir, "loan_snapshots"), path, start_date, end_date)
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA).select(*OUTPUT_COLUMNS)
    return read_store(spark, path)


BACKFILL_DAILY_CLEAN_SQL = """
SELECT mis_date_d AS snapshot_date, ma_cn_pgd AS branch_code, ma_kh AS cus_id,
       CAST(CASE WHEN regexp_full_match(trim(du_no_cuoi_ky), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(du_no_cuoi_ky) AS DECIMAL(38,2)) END AS DOUBLE) AS eop,
       t24_loan_code AS product_code
FROM loan_snapshots WHERE mis_date_d BETWEEN DATE '2021-06-01' AND DATE '2021-08-31' AND sector_id BETWEEN 1000 AND 1999
"""
