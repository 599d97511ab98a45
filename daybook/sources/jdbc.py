"""Relational sources and sinks over JDBC.

Connection settings come from arguments or from environment variables, never
from code. Reads use Spark's JDBC source: a whole table, a table split into
parallel ranges of a numeric column, or rows selected with Column predicates
that Spark pushes into the database's ``WHERE`` clause (values are rendered by
the database dialect, never pasted into query text by this library).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str = "DAYBOOK_JDBC_") -> JdbcConnection:
        """Settings from ``<prefix>URL``, ``DRIVER``, ``USER`` and ``PASSWORD``."""
        url = os.environ.get(prefix + "URL")
        if not url:
            raise ValueError(f"{prefix}URL is not set")
        return cls(url, os.environ.get(prefix + "DRIVER"), os.environ.get(prefix + "USER"), os.environ.get(prefix + "PASSWORD"))

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        opts.update({k: str(v) for k, v in self.properties.items()})
        return opts


@dataclass(frozen=True)
class RangeSplit:
    """Parallel read in ``num_partitions`` ranges of a numeric column.

    Bounds only set the stride of the ranges; rows outside them, and rows
    with NULL in the column, still arrive (in the first and last ranges).
    """

    column: str
    lower: int
    upper: int
    num_partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower),
            "upperBound": str(self.upper),
            "numPartitions": str(self.num_partitions),
        }


def range_split(
    column: str | None = None, lower: int | None = None, upper: int | None = None, num_partitions: int | None = None
) -> RangeSplit | None:
    """A :class:`RangeSplit` when all four settings are given, ``None`` when none is; anything else raises.

    A bound of 0 is a real bound.
    """
    given = {"column": column, "lower": lower, "upper": upper, "num_partitions": num_partitions}
    present = [k for k, v in given.items() if v is not None and v != ""]
    if not present:
        return None
    if len(present) != len(given):
        missing = [k for k in given if k not in present]
        raise ValueError(f"range options must be given together; missing {missing}")
    if int(num_partitions) < 1:
        raise ValueError("num_partitions must be at least 1")
    if int(lower) > int(upper):
        raise ValueError("lower bound must not exceed upper bound")
    return RangeSplit(str(column), int(lower), int(upper), int(num_partitions))


def read_options(
    conn: JdbcConnection,
    *,
    dbtable: str | None = None,
    query: str | None = None,
    split: RangeSplit | None = None,
    session_init: str | None = None,
    custom_schema: str | None = None,
    server_timezone: str | None = None,
    fetch_size: int | None = None,
) -> dict[str, str]:
    """Options for Spark's JDBC reader; empty settings are left out.

    A query combined with a range split is wrapped as an aliased subquery in
    ``dbtable``, since Spark does not split a ``query`` option.
    """
    if (dbtable is None) == (query is None):
        raise ValueError("give exactly one of dbtable and query")
    opts = conn.options()
    if split is not None:
        opts.update(split.options())
        opts["dbtable"] = dbtable if dbtable is not None else f"({query}) daybook_query"
    elif dbtable is not None:
        opts["dbtable"] = dbtable
    else:
        opts["query"] = query
    if session_init:
        opts["sessionInitStatement"] = session_init
    if custom_schema:
        opts["customSchema"] = custom_schema
    if server_timezone:
        opts["serverTimezone"] = server_timezone
    if fetch_size:
        opts["fetchsize"] = str(int(fetch_size))
    return opts


def jdbc_table_scan(spark: SparkSession, conn: JdbcConnection, table: str, **settings) -> DataFrame:
    """A whole database table as a distributed table."""
    return spark.read.format("jdbc").options(**read_options(conn, dbtable=table, **settings)).load()


def jdbc_partitioned_scan(spark: SparkSession, conn: JdbcConnection, table: str, split: RangeSplit, **settings) -> DataFrame:
    """A database table read in parallel ranges of a numeric column, all rows included."""
    return jdbc_table_scan(spark, conn, table, split=split, **settings)


def jdbc_query_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    columns: Iterable[str],
    where: Column | None = None,
    **settings,
) -> DataFrame:
    """Selected columns of the rows matching ``where``, filtered inside the database.

    The predicate is a Spark Column; Spark compiles it into the JDBC ``WHERE``
    clause through the database dialect, so values are never formatted into
    SQL by hand.
    """
    df = jdbc_table_scan(spark, conn, table, **settings)
    if where is not None:
        df = df.where(where)
    return df.select(*list(columns))


def jdbc_sql_scan(spark: SparkSession, conn: JdbcConnection, query: str, **settings) -> DataFrame:
    """The rows of a SQL statement run inside the database (for statements that take no values)."""
    return spark.read.format("jdbc").options(**read_options(conn, query=query, **settings)).load()


def jdbc_table_sink(df: DataFrame, conn: JdbcConnection, table: str, column_types: str | None = None, mode: str = "errorifexists") -> None:
    """Create ``table`` with declared column types and load ``df`` into it in one job.

    ``column_types`` is column DDL such as ``"name VARCHAR(200), opened_on DATE"``;
    the default save mode fails when the table exists.
    """
    writer = df.write.format("jdbc").options(**conn.options()).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


# Declared column types of the branch table in a relational target.
BRANCH_TABLE_TYPES = (
    "ma_cn_pgd VARCHAR(16), branch_name VARCHAR(200), area_code VARCHAR(8), company_code VARCHAR(8), opened_on DATE, closed_on DATE"
)


def ingest_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    sink_path: str,
    partition_by: str | None = "mis_date_d",
    save_mode: str = "errorifexists",
    split: RangeSplit | None = None,
    **settings,
) -> DataFrame:
    """Land a database table as Parquet (partitioned by ``partition_by``); returns the sink read back."""
    df = jdbc_table_scan(spark, conn, table, split=split, **settings)
    writer = df.write.mode(save_mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(sink_path)
    return spark.read.parquet(sink_path)
