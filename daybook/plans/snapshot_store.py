"""The date-partitioned snapshot store: landing a table into it and rewriting
its trailing reporting dates with fresh rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.filters import as_date
from daybook.operators.versions import latest_by
from daybook.sources.schemas import LOAN_SNAPSHOTS
from daybook.sources.store import write_partitioned

PARTITION = "mis_date_d"


def land_snapshots(snapshots: DataFrame, store_path: str, save_mode: str = "errorifexists") -> None:
    """Write snapshot rows into a store partitioned by reporting date."""
    write_partitioned(snapshots, store_path, PARTITION, mode=save_mode)


def read_snapshot_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The store read back with the ten source columns in their order and types."""
    return spark.read.schema(LOAN_SNAPSHOTS).option("basePath", store_path).parquet(store_path).select(*LOAN_SNAPSHOTS.fieldNames())


def rewrite_window(
    spark: SparkSession,
    store_path: str,
    fresh: DataFrame,
    run_date: dt.date | str = dt.date(2021, 8, 31),
    window_days: int = 1,
) -> DataFrame:
    """Replace the store's dates ``run_date - window_days + 1 .. run_date`` with fresh rows.

    The batch keeps, per loan and date, the most recently loaded row. Only the
    window's date partitions are rewritten (dynamic partition overwrite). A
    stored date of the window for which the batch has no rows fails the job
    before anything is written, since overwriting would leave it untouched
    with stale rows. Running it twice gives the same store as once.
    """
    if window_days < 1:
        raise ValueError("the rewrite window must be at least one day")
    hi = as_date(run_date)
    lo = hi - dt.timedelta(days=window_days - 1)
    in_window = F.col(PARTITION).between(F.lit(lo), F.lit(hi))
    batch = latest_by(fresh.where(in_window), ["loan_id", PARTITION], [F.col("etl_ts").desc()])
    stored_days = read_snapshot_store(spark, store_path).where(in_window).select(PARTITION).distinct()
    uncovered = stored_days.join(fresh.where(in_window).select(PARTITION).distinct(), PARTITION, "left_anti").collect()
    if uncovered:
        days = sorted(str(r[0]) for r in uncovered)
        raise ValueError(f"the batch has no rows for stored dates {days}; refusing to rewrite the window")
    write_partitioned(batch.select(*LOAN_SNAPSHOTS.fieldNames()), store_path, PARTITION, mode="overwrite", dynamic=True)
    return read_snapshot_store(spark, store_path)



def compact_store(
    spark: SparkSession,
    store_path: str,
    out_path: str,
    files_per_date: int = 8,
    save_mode: str = "errorifexists",
) -> DataFrame:
    """Rewrite a snapshot store (for example one filled by micro-batches) as a
    plain date-partitioned store with at most ``files_per_date`` files per date.

    Rows are spread over the files of a date by a hash of the loan id, so a
    large date still spreads over ``files_per_date`` tasks and a retried task
    writes the same rows. The source store is left as it is.
    """
    rows = read_snapshot_store(spark, store_path)
    write_partitioned(rows, out_path, PARTITION, mode=save_mode, files_per_partition=files_per_date, spread_by="loan_id")
    return read_snapshot_store(spark, out_path)
