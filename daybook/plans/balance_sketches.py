"""Balance percentiles and customer counts of any date range from small stored
summaries, one per reporting date, instead of the snapshots.

A summary holds a quantile sketch of the readable balances and a distinct-count
sketch of the customers. Both have a limited size however many loans they
cover, and sketches of several dates merge into that of the whole range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import read_money_double
from daybook.operators.filters import as_date, code_between
from daybook.sources.store import new_work_dir, write_partitioned
from daybook.sources.tables import read_table

PARTITION = "mis_date_d"
SCHEMA = f"n bigint, balances binary, customers binary, {PARTITION} date"
# Size of a quantile sketch: ranks are off by about 0.2 % of the rows, a fifth of what reports allow.
QUANTILE_SIZE = 1600
# Logarithm of a distinct-count sketch's size: counts are off by less than 1 %.
COUNT_SIZE = 14
RANGES = ((dt.date(2021, 6, 1), dt.date(2021, 6, 30)), (dt.date(2021, 7, 1), dt.date(2021, 8, 31)), (dt.date(2019, 12, 31), dt.date(2021, 8, 31)))
PERCENTILES = (50, 90, 99)


def balance_sketches(snapshots: DataFrame) -> DataFrame:
    """One summary per reporting date over the rows of sectors 1000 to 1999, repeats included."""
    rows = snapshots.where(code_between("sector_id", 1000, 1999)).select(PARTITION, read_money_double("du_no_cuoi_ky").alias("balance"), F.trim("ma_kh").alias("customer"))
    return rows.groupBy(PARTITION).agg(F.count("balance").alias("n"), F.kll_sketch_agg_double("balance", QUANTILE_SIZE).alias("balances"), F.hll_sketch_agg("customer", COUNT_SIZE).alias("customers"))


def store_sketches(snapshots: DataFrame, path: str) -> None:
    """Write the summaries of the dates in ``snapshots``; those of other dates stay as they are."""
    write_partitioned(balance_sketches(snapshots), path, PARTITION, mode="overwrite", dynamic=True)


def sketch_rollup(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date | str, dt.date | str]] = RANGES) -> DataFrame:
    """Number of balances, percentiles and distinct customers of each date range (both ends included), from stored summaries alone."""
    wanted = spark.createDataFrame([(as_date(a), as_date(b)) for a, b in dict.fromkeys(ranges)], "range_start date, range_end date")
    stored = spark.read.schema(SCHEMA).parquet(path)
    merged = wanted.join(stored, F.col(PARTITION).between(F.col("range_start"), F.col("range_end")), "left").groupBy("range_start", "range_end").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_double("balances", QUANTILE_SIZE).alias("balances"), F.hll_union_agg("customers").alias("customers")
    )
    percentile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("balances", F.lit(p / 100))).alias(f"p{p}")
    return merged.select("range_start", "range_end", "n", *[percentile(p) for p in PERCENTILES], F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("customers"))


def balance_sketch_rollup_job(spark: SparkSession, tables_dir: str, path: str | None = None, ranges: Sequence[tuple[dt.date | str, dt.date | str]] = RANGES) -> DataFrame:
    """Store the summaries in ``path`` (default: a new folder under the shared work folder) and answer ``ranges`` from them."""
    path = path or new_work_dir(spark, "balance-sketches")
    store_sketches(read_table(spark, tables_dir, "loan_snapshots"), path)
    return sketch_rollup(spark, path, ranges)
