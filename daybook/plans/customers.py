"""Customer master: newest capture per customer, validity ranges of captured
versions, and merging new captures into a stored latest-state table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dates import parse_date_text
from daybook.operators.components import connected_components
from daybook.operators.versions import greatest_first, latest_by, version_ranges
from daybook.sources.store import upsert_latest
from daybook.sources.tables import read_table

KEY = "ma_kh"
VERSION = "date"
# Tie-breakers among distinct captures of one customer and date: greatest
# phone, then name, then the remaining columns in table order (NULL lowest).
TIE_BREAKERS = ("phone", "cus_name", "cus_type", "id_number", "ma_cn_pgd", "is_staff", "is_vip")


def newest_first(tie_breakers: Sequence[str] = TIE_BREAKERS) -> list[Column]:
    return [F.col(VERSION).desc_nulls_last(), *greatest_first(tie_breakers)]


def customer_refresh(customers: DataFrame, tie_breakers: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """Newest capture of every customer (``yyyyMMdd`` text orders as dates), capture date dropped."""
    return latest_by(customers, KEY, newest_first(tie_breakers)).drop(VERSION)


def customer_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_refresh(read_table(spark, tables_dir, "customer_versions"))


_ORDERED = "date DESC, phone DESC NULLS LAST, cus_name DESC NULLS LAST, cus_type DESC NULLS LAST, id_number DESC NULLS LAST, ma_cn_pgd DESC NULLS LAST, is_staff DESC NULLS LAST, is_vip DESC NULLS LAST"

CUSTOMER_REFRESH_SQL = f"""
SELECT ma_kh, cus_name, cus_type, id_number, phone, ma_cn_pgd, is_staff, is_vip FROM customer_versions
QUALIFY row_number() OVER (PARTITION BY ma_kh ORDER BY {_ORDERED}) = 1
"""


def customer_version_ranges(customers: DataFrame, tie_breakers: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """One row per customer and capture date with ``valid_from``, ``valid_to`` (exclusive) and ``is_current``."""
    per_day = latest_by(customers, [KEY, VERSION], [*greatest_first(tie_breakers)])
    dated = per_day.where(F.col(VERSION).rlike(r"\A[0-9]{8}\z")).withColumn("valid_from", parse_date_text(VERSION, strict=False)).where(F.col("valid_from").isNotNull())
    ranged = version_ranges(dated, KEY)
    return ranged.select(
        KEY, "valid_from", "valid_to", "is_current", "cus_name", "cus_type", "id_number", "phone", "ma_cn_pgd", "is_staff", "is_vip"
    )


def customer_version_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_version_ranges(read_table(spark, tables_dir, "customer_versions"))


CUSTOMER_VERSION_RANGES_SQL = f"""
WITH d AS (SELECT *, TRY_CAST(try_strptime(date, '%Y%m%d') AS DATE) AS valid_from FROM customer_versions
           WHERE regexp_full_match(date, '[0-9]{{8}}')
           QUALIFY row_number() OVER (PARTITION BY ma_kh, date ORDER BY {_ORDERED}) = 1)
SELECT ma_kh, valid_from, lead(valid_from) OVER (PARTITION BY ma_kh ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY ma_kh ORDER BY valid_from) IS NULL AS is_current,
       cus_name, cus_type, id_number, phone, ma_cn_pgd, is_staff, is_vip
FROM d WHERE valid_from IS NOT NULL
"""


def merge_customer_captures(spark: SparkSession, store_path: str, batch: DataFrame, buckets: int = 16) -> DataFrame:
    """Merge new captures into the stored latest-state table keyed by customer code.

    Customers in the batch are inserted, or replaced when the batch holds a
    newer capture; others stay. Only the hash buckets the batch touches are
    rewritten, and merging the same batch again changes nothing.
    """
    upsert_latest(spark, store_path, batch, KEY, newest_first(), buckets)
    return spark.read.schema(batch.schema).parquet(store_path).select(*batch.columns)


IDENTITY_COLUMNS = ("id_number", "phone")


def customer_identity_groups(customers: DataFrame, shared: Sequence[str] = IDENTITY_COLUMNS) -> DataFrame:
    """Customer codes that share an identity number or phone in any capture, directly or through others: ma_kh, group_id, customers.

    Each value links its customers to the smallest of them, so a phone that
    thousands share gives thousands of links, not all pairs. Surrounding spaces
    do not count; missing and empty values link nobody. ``group_id`` is the
    smallest code of the group.
    """
    captures = customers.where(F.col(KEY).isNotNull()).select(F.trim(KEY).alias(KEY), *shared)
    kinds = [F.struct(F.lit(c).alias("kind"), F.trim(c).alias("value")) for c in shared]
    values = captures.select(KEY, F.explode(F.array(*kinds)).alias("v")).select(KEY, "v.kind", "v.value").where(F.col("value") != "").distinct()
    smallest = values.groupBy("kind", "value").agg(F.min(KEY).alias("smallest"))
    links = values.join(smallest, ["kind", "value"]).where(F.col(KEY) != F.col("smallest")).select(KEY, "smallest")
    groups = connected_components(links).withColumnsRenamed({"node": KEY, "root": "group_id"})
    named = captures.select(KEY).distinct().join(groups, KEY, "left").select(KEY, F.coalesce("group_id", KEY).alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers")), "group_id").select(KEY, "group_id", "customers")


def customer_identity_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_identity_groups(read_table(spark, tables_dir, "customer_versions"))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT trim(ma_kh) AS ma_kh, kind, trim(value) AS value
     FROM (SELECT ma_kh, 'id' AS kind, id_number AS value FROM customer_versions UNION ALL SELECT ma_kh, 'phone', phone FROM customer_versions) WHERE trim(value) <> ''),
e AS (SELECT DISTINCT a.ma_kh, b.ma_kh AS other FROM v a JOIN v b ON a.kind = b.kind AND a.value = b.value),
r AS (SELECT DISTINCT trim(ma_kh) AS ma_kh, trim(ma_kh) AS reached FROM customer_versions UNION SELECT r.ma_kh, e.other FROM r JOIN e ON e.ma_kh = r.reached)
SELECT ma_kh, min(reached) AS group_id, count(*) AS customers FROM r GROUP BY 1
"""
