"""Declared schemas of the loan-book tables. Readers never infer them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(*columns: tuple[str, str]) -> StructType:
    """A flat schema from ``(name, type)`` pairs using simple type names."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


LOAN_SNAPSHOTS = flat_schema(
    ("loan_id", "bigint"), ("mis_date_d", "date"), ("sector_id", "int"), ("ma_cn_pgd", "string"), ("ma_kh", "string"),
    ("t24_loan_code", "string"), ("du_no_cuoi_ky", "string"), ("ngay_vay", "date"), ("ngay_dao_han", "date"),
    ("etl_ts", "timestamp_ntz"),
)
REPAYMENT_SCHEDULES = flat_schema(("ID", "string"), ("DATE", "string"), ("AMOUNT", "string"), ("mis_date", "int"))
CUSTOMER_VERSIONS = flat_schema(
    ("ma_kh", "string"), ("cus_name", "string"), ("cus_type", "string"), ("id_number", "string"), ("phone", "string"),
    ("ma_cn_pgd", "string"), ("is_staff", "string"), ("is_vip", "string"), ("date", "string"),
)
LOAN_POSTINGS = flat_schema(
    ("posting_id", "bigint"), ("loan_id", "bigint"), ("event_ts", "timestamp"), ("posted_epoch", "string"),
    ("txn_type", "string"), ("amount", "double"), ("channel", "string"), ("ingest_ts", "timestamp"),
)
RUN_REQUESTS = flat_schema(
    ("request_id", "bigint"), ("job_name", "string"), ("requested_at", "timestamp_ntz"), ("run_mode", "string"),
    ("run_date", "string"), ("start_date", "string"), ("end_date", "string"), ("start_time", "string"),
    ("end_time", "string"), ("rewrite_date_window", "string"), ("regenerate_id", "string"),
)
COLLATERAL_DOCS = flat_schema(("doc_id", "string"), ("loan_id", "bigint"), ("captured_at", "timestamp"), ("payload", "string"))
BRANCH_AREAS = flat_schema(
    ("ma_cn_pgd", "string"), ("branch_name", "string"), ("area_code", "string"), ("company_code", "string"),
    ("opened_on", "date"), ("closed_on", "date"),
)
LOAN_PRODUCTS = flat_schema(("t24_loan_code", "string"), ("product_name", "string"), ("product_group", "string"), ("is_secured", "string"))
POSTING_TYPES = flat_schema(("txn_type", "string"), ("type_name", "string"), ("balance_sign", "int"))

TABLES: dict[str, StructType] = {
    "loan_snapshots": LOAN_SNAPSHOTS,
    "repayment_schedules": REPAYMENT_SCHEDULES,
    "customer_versions": CUSTOMER_VERSIONS,
    "loan_postings": LOAN_POSTINGS,
    "run_requests": RUN_REQUESTS,
    "collateral_docs": COLLATERAL_DOCS,
    "branch_areas": BRANCH_AREAS,
    "loan_products": LOAN_PRODUCTS,
    "posting_types": POSTING_TYPES,
}
