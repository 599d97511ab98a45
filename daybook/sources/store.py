"""Date-partitioned Parquet stores and the shared work folder.

Stores are plain Parquet folders partitioned by a date column. Replacing some
dates uses dynamic partition overwrite, which commits through Spark's output
committer: a failed job leaves the old partitions in place, and repeating a
job rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a private folder is created and
    registered; on a cluster an absent setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="daybook-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write stores need a shared folder")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return _join(checkpoint_root(spark), f"daybook-{purpose}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later uses neither recompute it nor depend on one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name if "://" in root else os.path.join(root, name)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: str | Iterable[str],
    mode: str = "errorifexists",
    dynamic: bool = False,
    files_per_partition: int | None = None,
    spread_by: str | Iterable[str] | None = None,
    open_files: int = 0,
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    ``dynamic`` with ``mode='overwrite'`` replaces only the partitions present
    in ``df``. By default no shuffle is added: the writer sorts each task's
    rows by the partition columns, so a large date stays spread over many
    tasks. With ``files_per_partition`` the rows are first shuffled on the
    partition columns plus a hash bucket of ``spread_by`` (a deterministic key,
    so a retried task routes every row the same way), which bounds the number
    of files per partition while a large partition still spreads over that
    many tasks. A task keeps up to ``open_files`` partitions open at a time and
    sorts only the rows of any others.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    if files_per_partition:
        if spread_by is None:
            raise ValueError("spread_by names the key that spreads a partition over its files")
        spread = bucket_of(spread_by, files_per_partition)
        df = df.repartition(*[F.col(c) for c in cols], spread)
    writer = df.write.mode(mode).partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, open_files or before)
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def stored_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files and partitions in a store folder; none when it is absent.

    The file system that Spark uses for the path is asked. As in Spark's own
    readers, names starting with a dot or underscore are no data, unless they
    name a partition.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return [name for name in names if "=" in name or not name.startswith((".", "_"))]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a store folder already holds data."""
    return bool(stored_names(spark, path))


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared work folder and read back, so that a result and its report come from one read of the source."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_column(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """A small text column made inside the JVM, in one partition."""
    rows = F.array(*[F.lit(v) for v in values]).cast("array<string>")
    return spark.range(0, 1, 1, 1).select(F.explode(rows).alias(name))


def write_report(report: DataFrame, name: str, path: str | None = None) -> None:
    """Write what a job reports beside its result to ``path`` (default: a new shared work folder), and log where."""
    target = path or new_work_dir(report.sparkSession, name)
    report.write.parquet(target)
    logging.getLogger(__name__).info("%s written to %s", name, target)


def bucket_of(key: str | Iterable[str], buckets: int):
    """Hash bucket of a key, ``0 <= bucket < buckets``."""
    names = [key] if isinstance(key, str) else list(key)
    return F.pmod(F.xxhash64(*[F.col(k) for k in names]), F.lit(int(buckets))).cast("int")


def upsert_latest(spark: SparkSession, store_path: str, batch: DataFrame, key: str | Iterable[str], order, buckets: int = 64) -> None:
    """Merge ``batch`` into a keyed latest-state Parquet table.

    The table is partitioned by a hash bucket of the key, in a column whose
    name states the number of buckets; merging with another number is refused,
    since keys would then be stored twice. The batch is reduced to its newest
    row per key, merged with the stored rows of the buckets it touches, and
    those buckets are replaced with dynamic partition overwrite; untouched
    buckets are not read or written. The merged rows are checkpointed to the
    shared work folder first, so the overwrite never reads the files it
    replaces. Merging the same batch again leaves the table unchanged, and a
    failed merge leaves the old buckets in place. An empty batch is fine at
    any time, also as the first.
    """
    from daybook.operators.versions import latest_by

    bucket = f"_bucket_of_{int(buckets)}"
    stored = stored_names(spark, store_path)
    if not all(name.startswith(bucket + "=") for name in stored):
        raise ValueError(f"the table in {store_path} is not split into {buckets} buckets; merge with the number it was written with")
    newest = latest_by(batch.withColumn(bucket, bucket_of(key, buckets)), key, order)
    if stored:
        touched = [r[0] for r in newest.select(bucket).distinct().collect()]
        existing = spark.read.parquet(store_path).where(F.col(bucket).isin(touched))
        checkpoint_root(spark)
        newest = latest_by(existing.unionByName(newest), key, order).checkpoint(eager=True)
    write_partitioned(newest, store_path, bucket, mode="overwrite", dynamic=True)
