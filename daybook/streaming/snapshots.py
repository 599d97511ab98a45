"""Continuous ingestion of snapshot files landing in a folder.

The landing folder is read as a stream of file paths (the ``binaryFile``
source, with the file content pruned away), so each micro-batch sees the new
files themselves. A file whose schema is not the declared ten-column snapshot
schema goes whole to a quarantine folder; the rows of the other files are
appended to the store, partitioned by reporting date and by micro-batch. The
batch level makes the append idempotent: a replayed micro-batch replaces its
own partitions instead of adding its rows twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.snapshot_store import PARTITION, read_snapshot_store
from daybook.sources.schemas import LOAN_SNAPSHOTS
from daybook.sources.store import path_exists, write_partitioned
from daybook.streaming.common import with_trigger

BATCH_COL = "ingest_batch"
# Schema of Spark's binaryFile source; only the path is selected, so file contents are never read.
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


# Parts of the messages with which Parquet readers refuse a file for its content: its footer, or its data.
BROKEN_FILE_SIGNS = ("is not a Parquet file", "corrupt", "org.apache.parquet.format", "UNABLE_TO_INFER_SCHEMA")
BROKEN_DATA_SIGNS = (*BROKEN_FILE_SIGNS, "org.apache.parquet.io.ParquetDecodingException", "could not decode", "FAILED_TO_UNCOMPRESS", "IndexOutOfBoundsException", "NegativeArraySizeException")
# Files looked at side by side; each look is a small Spark job.
FILES_AT_ONCE = 8
# Reporting dates that a task writes side by side, without sorting its rows first.
DATES_AT_ONCE = 32


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file byte for byte, whatever it holds."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    a, b = hadoop.Path(source), hadoop.Path(target)
    hadoop.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, True, conf)


def schema_matches(spark: SparkSession, path: str) -> str | None:
    """``None`` when the file has exactly the declared columns and types, else the reason."""
    try:
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
    except Exception as exc:
        # A passing read error must not send a good file to quarantine: only a broken format does.
        if any(sign in str(exc) for sign in BROKEN_FILE_SIGNS):
            return "not a readable Parquet file"
        raise
    wanted = {f.name: f.dataType.simpleString() for f in LOAN_SNAPSHOTS.fields}
    if found == wanted:
        return None
    missing = sorted(set(wanted) - set(found))
    extra = sorted(set(found) - set(wanted))
    differ = sorted(c for c in wanted if c in found and found[c] != wanted[c])
    return f"missing {missing}, extra {extra}, other types {differ}"


def data_is_readable(spark: SparkSession, path: str) -> str | None:
    """``None`` when every row of the file can be read, else the reason; an error that has nothing to do with its content is raised."""
    try:
        spark.read.schema(LOAN_SNAPSHOTS).parquet(path).write.format("noop").mode("overwrite").save()
    except Exception as exc:
        if any(sign in str(exc) for sign in BROKEN_DATA_SIGNS):
            return "damaged data"
        raise
    return None


def _split(paths: list[str], check: Callable[[str], str | None]) -> tuple[list[str], list[tuple[str, str]]]:
    """Paths that pass a check, and the others with the reason; several are checked at a time."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        checked = list(zip(paths, pool.map(check, paths)))
    return [p for p, reason in checked if reason is None], [(p, reason) for p, reason in checked if reason is not None]


def snapshot_file_stream(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = 100,
) -> StreamingQuery:
    """Append the rows of every landed snapshot file to the date-partitioned store once.

    ``max_files_per_trigger`` bounds the file names (and footers checked on the
    driver) per micro-batch. If a batch cannot be loaded, its files are read one
    by one: those with damaged data go to quarantine, and the rest is loaded.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(landing_path).select("path")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # File names of this micro-batch only: bounded by maxFilesPerTrigger.
        paths = sorted(r["path"] for r in batch.collect())
        good, bad = _split(paths, lambda p: schema_matches(session, p))

        def load(files: list[str]) -> None:
            if files:
                rows = session.read.schema(LOAN_SNAPSHOTS).parquet(*files).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
                write_partitioned(rows, store_path, [PARTITION, BATCH_COL], mode="overwrite", dynamic=True, open_files=DATES_AT_ONCE)

        try:
            load(good)
        except Exception:
            good, damaged = _split(good, lambda p: data_is_readable(session, p))
            if not damaged:
                raise
            bad += damaged
            load(good)

        def set_aside(number: int, path: str, reason: str) -> None:
            target = f"{quarantine_path.rstrip('/')}/batch={batch_id}/file={number}"
            copy_file(session, path, target + "/rows/" + path.rsplit("/", 1)[-1])
            session.createDataFrame([(path, reason, batch_id)], "source string, reason string, batch_id bigint").write.mode(
                "overwrite"
            ).json(target + "/reason")

        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            list(pool.map(lambda k: set_aside(k, *bad[k]), range(len(bad))))

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, trigger).start()


def read_ingested(spark: SparkSession, store_path: str) -> DataFrame:
    """The store read back: the ten snapshot columns, without the micro-batch level."""
    if not path_exists(spark, store_path):
        return spark.createDataFrame([], LOAN_SNAPSHOTS)
    return read_snapshot_store(spark, store_path)
