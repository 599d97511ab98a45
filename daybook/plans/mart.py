"""The reporting table of the loan book: one clean row per in-scope loan and
reporting date, with its area, product group and customer as known that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import MONEY_TYPE, exact_amount, exact_total, read_money_double
from daybook.operators.filters import as_date, in_scope
from daybook.plans.customers import CUSTOMER_VERSION_RANGES_SQL, customer_version_ranges
from daybook.plans.snapshots import snapshot_dedup_latest_load
from daybook.plans.sql import IN_SCOPE, money
from daybook.sources.store import new_work_dir, write_partitioned
from daybook.sources.tables import read_table

PARTITION = "mis_date_d"
COLUMNS = ["mis_date_d", "loan_id", "branch_code", "area_code", "cus_id", "cus_name", "cus_type", "product_code", "product_group", "eop"]


def as_known(facts: DataFrame, ranges: DataFrame, key: str, day: str) -> DataFrame:
    """``facts`` with the columns of the version of ``key`` in force on each row's ``day``; NULL without one.

    ``ranges`` has ``valid_from`` and an exclusive ``valid_to`` that do not
    overlap within a key, so every fact stays one row. The join is an equality
    on the key; the dates only choose among the few versions of that key.
    """
    versions = ranges.withColumnRenamed(key, "_version_key")
    valid = (F.col(day) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    return facts.join(versions, (F.col(key) == F.col("_version_key")) & valid, "left").drop("_version_key", "valid_from", "valid_to")


def loan_mart(snapshots: DataFrame, customers: DataFrame, branches: DataFrame, products: DataFrame) -> DataFrame:
    """Each in-scope loan on each reporting date, by its latest load, with the names that reports need.

    Codes without a match in the branch, product or customer tables leave NULL.
    Later customer captures never change earlier dates. The two small tables
    are joined through the planner's size-checked broadcast.
    """
    clean = lambda c: F.upper(F.trim(c))
    columns = ["loan_id", "mis_date_d", "sector_id", "ma_cn_pgd", "ma_kh", "t24_loan_code", "du_no_cuoi_ky", "etl_ts"]
    loans = snapshot_dedup_latest_load(snapshots.select(*columns)).where(in_scope()).select(
        "mis_date_d", "loan_id", clean("ma_cn_pgd").alias("branch_code"), clean("ma_kh").alias("cus_id"), clean("t24_loan_code").alias("product_code"), read_money_double("du_no_cuoi_ky").alias("eop")
    )
    areas = branches.select(F.col("ma_cn_pgd").alias("branch_code"), "area_code")
    groups = products.select(F.col("t24_loan_code").alias("product_code"), "product_group")
    ranges = customer_version_ranges(customers).select(F.col("ma_kh").alias("cus_id"), "valid_from", "valid_to", "cus_name", clean("cus_type").alias("cus_type"))
    return as_known(loans.join(areas, "branch_code", "left").join(groups, "product_code", "left"), ranges, "cus_id", "mis_date_d").select(*COLUMNS)


def write_loan_mart(mart: DataFrame, path: str, day: dt.date | str | None = None) -> DataFrame:
    """Write the mart partitioned by reporting date, or replace one date of it; returns the stored table.

    Only dates present in what is written are replaced. So a ``day`` without
    any row is refused: its old rows would stay.
    """
    if day is not None:
        mart = mart.where(F.col(PARTITION) == F.lit(as_date(day)))
        if mart.isEmpty():
            raise ValueError(f"the mart has no rows for {day}; its stored date is left as it is")
    write_partitioned(mart, path, PARTITION, mode="overwrite", dynamic=True)
    return read_loan_mart(mart.sparkSession, path)


def read_loan_mart(spark: SparkSession, path: str) -> DataFrame:
    schema = "loan_id bigint, branch_code string, area_code string, cus_id string, cus_name string, cus_type string, product_code string, product_group string, eop double, mis_date_d date"
    return spark.read.schema(schema).parquet(path).select(*COLUMNS)


def loan_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_mart(*[read_table(spark, tables_dir, t) for t in ("loan_snapshots", "customer_versions", "branch_areas", "loan_products")])


def loan_mart_job(spark: SparkSession, tables_dir: str, path: str | None = None, day: dt.date | str | None = None) -> DataFrame:
    """Build the mart, or one ``day`` of it, in ``path`` (default: a new folder under the shared work folder)."""
    return write_loan_mart(loan_mart_from_tables(spark, tables_dir), path or new_work_dir(spark, "loan-mart"), day)


LOAN_MART_SQL = f"""
WITH l AS (SELECT mis_date_d, loan_id, upper(trim(ma_cn_pgd)) AS branch_code, upper(trim(ma_kh)) AS cus_id, upper(trim(t24_loan_code)) AS product_code,
                  {money('du_no_cuoi_ky')} AS eop
           FROM (SELECT * FROM loan_snapshots QUALIFY row_number() OVER (PARTITION BY loan_id, mis_date_d ORDER BY etl_ts DESC) = 1) WHERE {IN_SCOPE}),
v AS ({CUSTOMER_VERSION_RANGES_SQL})
SELECT l.mis_date_d, loan_id, branch_code, area_code, cus_id, v.cus_name, upper(trim(v.cus_type)) AS cus_type, product_code, product_group, CAST(eop AS DOUBLE) AS eop
FROM l LEFT JOIN branch_areas a ON a.ma_cn_pgd = branch_code LEFT JOIN loan_products p ON p.t24_loan_code = product_code
LEFT JOIN v ON v.ma_kh = cus_id AND valid_from <= l.mis_date_d AND (valid_to IS NULL OR valid_to > l.mis_date_d)
"""

CUBE_COLUMNS = {"area_code": "all_areas", "product_group": "all_product_groups", "cus_type": "all_cus_types"}


def loan_book_cube(mart: DataFrame) -> DataFrame:
    """Loans, customers and balance at each month-end, by area, product group and customer type, with every subtotal.

    A flag column tells a subtotal over all areas from the group of loans
    without a known area. Balances are added up exactly. Loans are reduced to
    one row per customer and group before they are spread over the subtotals.
    """
    ends = mart.where(F.col("mis_date_d") == F.last_day("mis_date_d")).groupBy("mis_date_d", *CUBE_COLUMNS, "cus_id").agg(F.count(F.lit(1)).alias("loans"), F.sum(exact_amount("eop")).cast(MONEY_TYPE).alias("exact"))
    sets = [[c for k, c in enumerate(CUBE_COLUMNS) if chosen >> k & 1] for chosen in range(8)]
    keys = [F.col(c) for c in ("mis_date_d", *CUBE_COLUMNS)]
    found = ends.groupingSets([[F.col("mis_date_d"), *[F.col(c) for c in s]] for s in sets], *keys).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in CUBE_COLUMNS.items()],
        F.sum("loans").alias("loans"),
        F.count_distinct("cus_id").alias("customers"),
        exact_total(F.col("exact")).alias("eop"),
    )
    return found.select("mis_date_d", *CUBE_COLUMNS, *CUBE_COLUMNS.values(), "loans", "customers", "eop")


def loan_book_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_book_cube(loan_mart_from_tables(spark, tables_dir))


LOAN_BOOK_CUBE_SQL = f"""
SELECT mis_date_d, area_code, product_group, cus_type, grouping(area_code) = 1 AS all_areas, grouping(product_group) = 1 AS all_product_groups,
       grouping(cus_type) = 1 AS all_cus_types, count(*) AS loans, count(DISTINCT cus_id) AS customers, CAST(COALESCE(sum(CAST(eop AS DECIMAL(38,6))), 0) AS DOUBLE) AS eop
FROM ({LOAN_MART_SQL}) WHERE mis_date_d = last_day(mis_date_d)
GROUP BY mis_date_d, CUBE (area_code, product_group, cus_type)
"""
