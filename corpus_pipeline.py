"""A training corpus from raw documents: filter, remove duplicates, pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with the columns it got; the last returns
packed sequences instead. ``run`` applies them to the ``documents`` table and
writes each step's result to the shared work folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.exact_dedup import drop_exact_duplicates
from daybook.llm.packing import default_tokenizer, pack_documents
from daybook.llm.quality_classifier import drop_low_quality, fit_documents
from daybook.llm.quality_rules import drop_poor_documents
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.tables import documents
from daybook.sources.store import new_work_dir
from daybook.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_poor_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_low_quality(docs, fit_documents(docs, read_table(spark, tables_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table after all steps."""
    docs = documents(spark, tables_dir)
    for name, step in STAGES:
        path = new_work_dir(spark, name)
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
