"""Collateral documents: typed landing of JSON payloads with a quarantine for
invalid ones, and loan-to-value from balances and latest collateral values.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import read_money_double
from daybook.operators.filters import as_date, code_between, instant_literal
from daybook.operators.versions import latest_by
from daybook.plans.sql import money
from daybook.sources.schemas import COLLATERAL_DOCS
from daybook.sources.tables import read_table, table_path

# Declared JSON schema of a payload: numbers read as doubles, so a value
# written as text (such as '1.200.000.000') does not parse and gives NULL.
PAYLOAD_SCHEMA = (
    "type string, currency string, value double, owner struct<cus_code: string, share_pct: double>, "
    "valuations array<string>, address string, note string"
)

TYPED_COLUMNS = (
    "doc_id", "loan_id", "captured_at", "coll_type", "currency", "value", "owner_cus_code",
    "share_pct", "valuation_count", "address", "note",
)


def is_json_object(payload: Column) -> Column:
    """True when the text is one valid JSON object and nothing else."""
    # As a list item, text before or after the object is an error too.
    items = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.json_object_keys(payload).isNotNull() & (F.size(items) == 1)


def _number(c: Column) -> Column:
    return F.when(F.abs(c) < float("inf"), c)


def with_json_check(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_ok", F.coalesce(is_json_object(F.col("payload")), F.lit(False)))


def typed_collateral(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed fields of valid payloads, and the quarantine (``doc_id, payload``) of the rest."""
    checked = docs if "_ok" in docs.columns else with_json_check(docs)
    parsed = checked.where(F.col("_ok")).withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
    typed = parsed.select(
        "doc_id",
        "loan_id",
        "captured_at",
        F.col("_p.type").alias("coll_type"),
        F.col("_p.currency").alias("currency"),
        _number(F.col("_p.value")).alias("value"),
        F.col("_p.owner.cus_code").alias("owner_cus_code"),
        _number(F.col("_p.owner.share_pct")).alias("share_pct"),
        F.size("_p.valuations").alias("_n"),
        F.col("_p.address").alias("address"),
        F.col("_p.note").alias("note"),
    )
    typed = typed.withColumn("valuation_count", F.when(F.col("_n") >= 0, F.col("_n"))).select(*TYPED_COLUMNS)
    quarantine = checked.where(~F.col("_ok")).select("doc_id", "payload")
    return typed, quarantine


def read_documents(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a document collection with the declared collateral schema (no inference)."""
    return spark.read.format(fmt).options(**(options or {})).schema(COLLATERAL_DOCS).load(source)


def collateral_ingest(docs: DataFrame, sink_path: str, quarantine_path: str, save_mode: str = "overwrite") -> DataFrame:
    """Land typed collateral rows as Parquet and quarantine invalid payloads; returns the sink read back.

    Documents are read and checked once; both outputs come from the kept rows.
    """
    checked = with_json_check(docs).persist(StorageLevel.DISK_ONLY)
    try:
        typed, quarantine = typed_collateral(checked)
        typed.write.mode(save_mode).parquet(sink_path)
        quarantine.write.mode(save_mode).parquet(quarantine_path)
    finally:
        checked.unpersist()
    return docs.sparkSession.read.parquet(sink_path)


def collateral_ingest_job(spark: SparkSession, tables_dir: str, sink_path: str | None = None, save_mode: str = "overwrite") -> DataFrame:
    from daybook.sources.store import new_work_dir

    root = sink_path or new_work_dir(spark, "collateral")
    docs = read_documents(spark, table_path(tables_dir, "collateral_docs"))
    return collateral_ingest(docs, root.rstrip("/") + "/typed", root.rstrip("/") + "/quarantine", save_mode)


_VALID_JSON = "json_valid(payload) AND json_type(payload) = 'OBJECT'"
_NUM = "CASE WHEN json_type(payload, '{p}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '{p}') AS DOUBLE) END"

COLLATERAL_INGEST_SQL = f"""
SELECT doc_id, loan_id, captured_at, json_extract_string(payload, '$.type') AS coll_type,
       json_extract_string(payload, '$.currency') AS currency, {_NUM.format(p='$.value')} AS value,
       json_extract_string(payload, '$.owner.cus_code') AS owner_cus_code, {_NUM.format(p='$.owner.share_pct')} AS share_pct,
       CAST(json_array_length(payload, '$.valuations') AS INT) AS valuation_count,
       json_extract_string(payload, '$.address') AS address, json_extract_string(payload, '$.note') AS note
FROM collateral_docs WHERE {_VALID_JSON}
"""


def loan_to_value(
    snapshots: DataFrame,
    docs: DataFrame,
    day: dt.date | str = dt.date(2021, 8, 31),
    captured_before: dt.datetime | None = None,
) -> DataFrame:
    """Loan-to-value of each secured loan on ``day`` from its balance and latest collateral values.

    Collateral versions captured before ``captured_before`` (default: the next
    day, 00:00 UTC) are cut to the latest per document, summed per loan, and
    joined to the day's latest in-scope balance; both sides hold one row per
    loan before the join.
    """
    d = as_date(day)
    cutoff = captured_before or dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    rows = snapshots.where((F.col("mis_date_d") == F.lit(d)) & code_between("sector_id", 1000, 1999))
    balances = latest_by(rows.select("loan_id", "etl_ts", "du_no_cuoi_ky"), "loan_id", [F.col("etl_ts").desc()]).select(
        "loan_id", read_money_double("du_no_cuoi_ky").alias("balance")
    ).where(F.col("balance").isNotNull())
    versions = docs.where(F.col("captured_at") < instant_literal(cutoff))
    latest_docs = latest_by(versions, "doc_id", [F.col("captured_at").desc()])
    typed, _ = typed_collateral(latest_docs.where(F.col("loan_id").isNotNull()))
    values = typed.where(F.col("value").isNotNull()).groupBy("loan_id").agg(
        F.sum("value").alias("collateral_value"), F.count(F.lit(1)).alias("docs")
    )
    joined = balances.join(values, "loan_id").where(F.col("collateral_value") > 0)
    return joined.select(
        "loan_id",
        F.col("balance").cast("double").alias("balance"),
        "collateral_value",
        "docs",
        (F.col("balance").cast("double") / F.col("collateral_value")).alias("ltv"),
    )


def loan_to_value_job(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2021, 8, 31)) -> DataFrame:
    return loan_to_value(read_table(spark, tables_dir, "loan_snapshots"), read_table(spark, tables_dir, "collateral_docs"), day)


LOAN_TO_VALUE_SQL = f"""
WITH bal AS (SELECT loan_id, {money('du_no_cuoi_ky')} AS balance FROM loan_snapshots
             WHERE mis_date_d = DATE '2021-08-31' AND sector_id BETWEEN 1000 AND 1999
             QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_ts DESC) = 1),
d AS (SELECT * FROM collateral_docs WHERE captured_at < TIMESTAMPTZ '2021-09-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY captured_at DESC) = 1),
v AS (SELECT loan_id, sum({_NUM.format(p='$.value')}) AS collateral_value, count({_NUM.format(p='$.value')}) AS docs
      FROM d WHERE loan_id IS NOT NULL AND {_VALID_JSON} AND {_NUM.format(p='$.value')} IS NOT NULL GROUP BY 1)
SELECT b.loan_id, CAST(b.balance AS DOUBLE) AS balance, v.collateral_value, v.docs, CAST(b.balance AS DOUBLE) / v.collateral_value AS ltv
FROM bal b JOIN v ON b.loan_id = v.loan_id WHERE b.balance IS NOT NULL AND v.collateral_value > 0
"""
