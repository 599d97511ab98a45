"""Quality classifier: an ensemble of rules over text statistics.

A random forest of shallow trees proposes conjunctive rules (the path to each
node), a lasso logistic regression gives most of them weight zero, and the
rest become one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.tables import documents, unused
from daybook.llm.words import text_stats
from daybook.sources.store import checkpointed
from daybook.sources.tables import read_table

_BRANCH = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def features(stats: Column) -> dict[str, Column]:
    """Statistics that the rules test: sizes and shares, all defined for empty texts."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "words": stats["n_words"].cast("double"),
        "word_length": stats["word_chars"] / words,
        "symbol_share": stats["n_symbols"] / chars,
        "upper_share": stats["n_upper"] / chars,
        "digit_share": stats["n_digits"] / chars,
        "bang_share": stats["n_bangs"] / words,
        "distinct_share": stats["n_distinct_words"] / words,
        "repeat_share": stats["n_repeat_words"] / words,
        "copied_line_share": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node in Spark's text form of a tree ensemble, each once."""
    path: list[tuple[int, Condition]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        if not (m := _BRANCH.match(line)):
            continue
        depth = len(m[1])
        path = [p for p in path if p[0] < depth]
        path.append((depth, Condition(names[int(m[3])], m[4] == ">", float(m[5]))))
        rules[tuple(c for _, c in path)] = None
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, stats: Column) -> Column:
        values = features(stats)
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + F.when(_all(rule, values), F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    matched = rule[0].column(values)
    for condition in rule[1:]:
        matched = matched & condition.column(values)
    return matched


def fit_rules(labelled: DataFrame, stats_col: str, label_col: str, trees: int = 10, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Learn rules and weights from rows with :func:`daybook.llm.words.text_stats` and a 0/1 label.

    Other labels are left out. If only one class (or none) is left, every text
    scores the share of label 1, or 1 where there are no labels.
    """
    values = features(F.col(stats_col))
    names = list(values)
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), F.array(*values.values()).alias("values")).persist()
    try:
        seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(seen) < 2:
            return RuleModel({}, -30.0 if 0.0 in seen else 30.0)
        forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
        rules = tree_rules(forest.fit(rows.select("label", array_to_vector("values").alias("features"))).toDebugString, names)
        if not rules:
            return RuleModel({}, 30.0 if seen[1.0] >= seen[0.0] else -30.0)
        stored = {n: F.col("values")[k] for k, n in enumerate(names)}
        matches = F.array(*[F.when(_all(r, stored), 1.0).otherwise(0.0) for r in rules])
        lasso = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50)
        model = lasso.fit(rows.select("label", array_to_vector(matches).alias("features")))
    finally:
        rows.unpersist()
    return RuleModel({r: float(w) for r, w in zip(rules, model.coefficients) if w}, float(model.intercept))


def learnable(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a quarter of all documents are held out to measure the model."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def labelled_stats(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and quality label of the documents whose labels may be learned from."""
    chosen = labels.where(learnable(F.col("doc_id"))).select("doc_id", "quality")
    return scored.join(chosen, "doc_id").select("stats", "quality")


def drop_low_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", min_score: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score below ``min_score``; a null text counts as empty."""
    stats = unused(docs, "stats")
    return docs.withColumn(stats, text_stats(text_col)).where(model.score(F.col(stats)) >= min_score).drop(stats)


def fit_documents(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from the labelled rows among ``docs``."""
    return fit_rules(labelled_stats(docs.select("doc_id", text_stats("text").alias("stats")), labels), "stats", "quality")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    scored = checkpointed(documents(spark, tables_dir).select("doc_id", text_stats("text").alias("stats")))
    model = fit_rules(labelled_stats(scored, read_table(spark, tables_dir, "labels")), "stats", "quality")
    result = scored.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), model.score(F.col("stats")).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
