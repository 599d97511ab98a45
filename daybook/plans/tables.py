"""Column and row-set edits applied to the loan-book tables: renames, affixes,
shared projections, bulk text edits, key conversion, flag parsing, literal rows,
empty clones and schema-checked unions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.flags import is_flag_token
from daybook.operators.columns import (
    affix_cols,
    convert_to_int,
    invalid_flag_tokens,
    lower_cols,
    parse_bool_cols,
    rename_cols,
    select_common,
    trim_cols,
    upper_cols,
)
from daybook.operators.sets import add_rows, checked_union, empty_clone, missing_columns
from daybook.plans.lending import CLEAN_COLUMNS
from daybook.sources.store import landed, one_column, write_report
from daybook.sources.tables import read_table

# Snapshot columns renamed to the names the daily reports use.
REPORT_NAMES = {
    "ma_cn_pgd": "branch_code",
    "du_no_cuoi_ky": "eop",
    "ma_kh": "cus_id",
    "t24_loan_code": "product_code",
    "ngay_vay": "start_date",
    "ngay_dao_han": "maturity_date",
}


def rename_cols_job(spark: SparkSession, tables_dir: str, mapping: Mapping[str, str] = REPORT_NAMES) -> DataFrame:
    return rename_cols(read_table(spark, tables_dir, "loan_snapshots"), mapping)


RENAME_COLS_SQL = """
SELECT loan_id, mis_date_d, sector_id, ma_cn_pgd AS branch_code, ma_kh AS cus_id, t24_loan_code AS product_code,
       du_no_cuoi_ky AS eop, ngay_vay AS start_date, ngay_dao_han AS maturity_date, etl_ts FROM loan_snapshots
"""


def affix_cols_job(spark: SparkSession, tables_dir: str, prefix: str = "cv_", suffix: str = "", cols: Sequence[str] | None = None, exclude_cols: Sequence[str] = ("ma_kh",)) -> DataFrame:
    return affix_cols(read_table(spark, tables_dir, "customer_versions"), prefix, suffix, cols, exclude_cols)


AFFIX_COLS_SQL = """
SELECT ma_kh, cus_name AS cv_cus_name, cus_type AS cv_cus_type, id_number AS cv_id_number, phone AS cv_phone,
       ma_cn_pgd AS cv_ma_cn_pgd, is_staff AS cv_is_staff, is_vip AS cv_is_vip, date AS cv_date FROM customer_versions
"""


def select_common_job(spark: SparkSession, tables_dir: str, exclude_cols: Sequence[str] = ()) -> DataFrame:
    customers = read_table(spark, tables_dir, "customer_versions")
    return select_common(customers, read_table(spark, tables_dir, "loan_snapshots"), exclude_cols)


SELECT_COMMON_SQL = "SELECT ma_cn_pgd, ma_kh FROM customer_versions"

CUSTOMER_TEXT_COLS = ("ma_kh", "cus_name", "cus_type", "ma_cn_pgd")


def trim_cols_job(spark: SparkSession, tables_dir: str, cols: Sequence[str] = CUSTOMER_TEXT_COLS) -> DataFrame:
    return trim_cols(read_table(spark, tables_dir, "customer_versions"), cols)


TRIM_COLS_SQL = """
SELECT trim(ma_kh, ' ') AS ma_kh, trim(cus_name, ' ') AS cus_name, trim(cus_type, ' ') AS cus_type, id_number, phone,
       trim(ma_cn_pgd, ' ') AS ma_cn_pgd, is_staff, is_vip, date FROM customer_versions
"""


def upper_cols_job(spark: SparkSession, tables_dir: str, cols: Sequence[str] = ("cus_name", "cus_type", "ma_cn_pgd")) -> DataFrame:
    return upper_cols(read_table(spark, tables_dir, "customer_versions"), cols)


UPPER_COLS_SQL = """
SELECT ma_kh, upper(cus_name) AS cus_name, upper(cus_type) AS cus_type, id_number, phone, upper(ma_cn_pgd) AS ma_cn_pgd,
       is_staff, is_vip, date FROM customer_versions
"""


def lower_cols_job(spark: SparkSession, tables_dir: str, cols: Sequence[str] = ("cus_type", "ma_cn_pgd", "is_staff", "is_vip")) -> DataFrame:
    return lower_cols(read_table(spark, tables_dir, "customer_versions"), cols)


LOWER_COLS_SQL = """
SELECT ma_kh, cus_name, lower(cus_type) AS cus_type, id_number, phone, lower(ma_cn_pgd) AS ma_cn_pgd,
       lower(is_staff) AS is_staff, lower(is_vip) AS is_vip, date FROM customer_versions
"""


def convert_to_int_job(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("ID", "mis_date")) -> DataFrame:
    return convert_to_int(read_table(spark, tables_dir, "repayment_schedules"), columns)


CONVERT_TO_INT_SQL = """
SELECT CAST(trim(ID) AS BIGINT) AS ID, DATE, AMOUNT, CAST(mis_date AS BIGINT) AS mis_date FROM repayment_schedules
"""

FLAG_COLS = ("is_staff", "is_vip")


def parse_bool_cols_job(spark: SparkSession, tables_dir: str, cols: Sequence[str] = FLAG_COLS, quarantine_path: str | None = None) -> DataFrame:
    """Lenient parse: invalid tokens become NULL and are listed in a quarantine table.

    The source is read once; the quarantine is taken from the stored rows that
    kept their original tokens because one of them is invalid.
    """
    source = read_table(spark, tables_dir, "customer_versions")
    valid = reduce(Column.__and__, [is_flag_token(c) for c in cols])
    tokens = F.when(~valid, F.struct(*[F.col(c) for c in cols]))
    stored = landed(parse_bool_cols(source.withColumn("_tokens", tokens), cols, strict=False), "parsed-flags")
    invalid = stored.where(F.col("_tokens").isNotNull()).withColumns({c: F.col(f"_tokens.{c}") for c in cols}).drop("_tokens")
    write_report(invalid_flag_tokens(invalid, cols), "flag-quarantine", quarantine_path)
    return stored.drop("_tokens")


def flag_quarantine_job(spark: SparkSession, tables_dir: str, cols: Sequence[str] = FLAG_COLS) -> DataFrame:
    """Rows with an invalid flag token, one row per (row, column), with the token."""
    return invalid_flag_tokens(read_table(spark, tables_dir, "customer_versions"), cols)


_FLAG_SQL = (
    "CASE WHEN {c} IN ('True', 'TRUE', 'true', '1') THEN TRUE "
    "WHEN {c} IS NULL OR {c} IN ('False', 'FALSE', 'false', '0', '') THEN FALSE END"
)
PARSE_BOOL_COLS_SQL = f"""
SELECT ma_kh, cus_name, cus_type, id_number, phone, ma_cn_pgd, {_FLAG_SQL.format(c='is_staff')} AS is_staff,
       {_FLAG_SQL.format(c='is_vip')} AS is_vip, date FROM customer_versions
"""

# Card products appended to the product table: one new, one repeating a stored row.
EXTRA_PRODUCTS = (
    ("CARD-GOLD", "Gold credit card", "CARD", "0"),
    ("CARD-UNSEC", "Unsecured credit card", "CARD", "0"),
)


def add_rows_job(spark: SparkSession, tables_dir: str, rows: Sequence[tuple] = EXTRA_PRODUCTS) -> DataFrame:
    return add_rows(read_table(spark, tables_dir, "loan_products"), rows)


ADD_ROWS_SQL = """
SELECT * FROM loan_products
UNION ALL SELECT 'CARD-GOLD', 'Gold credit card', 'CARD', '0'
UNION ALL SELECT 'CARD-UNSEC', 'Unsecured credit card', 'CARD', '0'
"""


def empty_clone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_clone(read_table(spark, tables_dir, "loan_snapshots"))


EMPTY_CLONE_SQL = "SELECT * FROM loan_snapshots LIMIT 0"


def checked_union_job(
    spark: SparkSession,
    tables_dir: str,
    base_day: dt.date = dt.date(2021, 8, 30),
    incoming_day: dt.date = dt.date(2021, 8, 31),
    allow_missing: bool = True,
    report_path: str | None = None,
) -> DataFrame:
    """One day's rows appended to another's, the incoming feed lacking load times; reports the columns it lacks."""
    snaps = read_table(spark, tables_dir, "loan_snapshots")
    base = snaps.where(F.col("mis_date_d") == F.lit(base_day))
    incoming = snaps.where(F.col("mis_date_d") == F.lit(incoming_day)).drop("etl_ts")
    union, missing = checked_union(base, incoming, allow_missing)
    write_report(one_column(spark, "column_name", missing), "missing-columns", report_path)
    return union


CHECKED_UNION_SQL = """
SELECT * FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-30'
UNION ALL
SELECT loan_id, mis_date_d, sector_id, ma_cn_pgd, ma_kh, t24_loan_code, du_no_cuoi_ky, ngay_vay, ngay_dao_han, NULL
FROM loan_snapshots WHERE mis_date_d = DATE '2021-08-31'
"""


def missing_columns_job(spark: SparkSession, tables_dir: str, required: DataFrame | Sequence[str] = tuple(CLEAN_COLUMNS)) -> DataFrame:
    """Required column names that the customer master lacks; by default those the daily clean-up renames."""
    missing = missing_columns(read_table(spark, tables_dir, "customer_versions"), required)
    return spark.createDataFrame([(c,) for c in missing], "column_name string")


MISSING_COLUMNS_SQL = """
SELECT column_name FROM (VALUES ('ma_cn_pgd'), ('du_no_cuoi_ky'), ('ma_kh'), ('t24_loan_code')) r(column_name)
WHERE column_name NOT IN (SELECT c.column_name FROM duckdb_columns() c WHERE c.table_name = 'customer_versions')
"""
