"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees fitted to labelled documents give conjunctions of thresholds, one for each path from
a root. A lasso logistic regression keeps the few that matter, and those become one Spark column
expression over the statistics.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm import words
from tidemark.llm.tables import documents, fold, stored
from tidemark.session import read_input

THRESHOLD = 0.7
FIT_ROWS = 20_000  # most labelled rows to fit on, chosen by a hash of their id
TREES, DEPTH, LASSO = 12, 4, 0.0005

BYTES = {
    "upper": range(65, 91), "digit": range(48, 58), "line": [10], "stop": map(ord, ".,;:'\"()?-"), "mark": [33],
    "symbol": map(ord, "#$%&*+/<=>@[\\]^_`{|}~"), "beyond": range(128, 256),
}
STATISTICS = ["words", "word_bytes", "distinct", "top", "longest", *BYTES]
Condition = tuple[str, str, float]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = [np.isin(np.arange(256), list(members)) for members in BYTES.values()]
    for batch in batches:
        parts = [np.empty((len(STATISTICS), 0))]
        for _, offsets, data in words.blocks(batch["text"]):
            found = words.split(offsets, data)
            hashes, sizes = found.hashes(), found.ends - found.starts
            count, length = np.diff(found.first), np.maximum(np.diff(offsets), 1)
            distinct, top, longest = np.zeros((3, len(count)))
            for i in np.flatnonzero(count):
                mine = slice(found.first[i], found.first[i + 1])
                times = np.unique(hashes[mine], return_counts=True)[1]
                distinct[i], top[i], longest[i] = len(times) / count[i], times.max() / count[i], sizes[mine].max()
            total = np.concatenate([[0], np.cumsum(sizes)])
            shares = [np.diff(np.concatenate([[0], np.cumsum(c[data])])[offsets]) / length for c in classes]
            spelled = np.diff(total[found.first]) / np.maximum(count, 1)
            parts.append(np.stack([count, spelled, distinct, top, longest, *shares]))
        yield pa.record_batch([batch["id"], *map(pa.array, np.concatenate(parts, axis=1))], ["id", *STATISTICS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the statistics of each whole text: counts, repetition, and shares of kinds of bytes.

    Null text counts as empty, where all statistics are 0. Rows without an id are left out; a
    repeated row is counted again.
    """
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return documents(docs, id_col, text_col).mapInArrow(_statistics, f"id long, {schema}")


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path from a root in the printed form of a tree ensemble, as a conjunction of thresholds."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return sorted(rules)


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    holds = (F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule)
    return reduce(operator.and_, holds).cast("double")


def fit_rules(examples: DataFrame) -> Column:
    """Score column (0 to 1) fitted to ``examples``: the statistics and a 0/1 column ``label``.

    With fewer than two classes the score is the constant share of label 1, or 0.5 without rows.
    """
    shares = examples.agg(F.avg("label"), F.countDistinct("label")).first()
    if shares[1] < 2:
        return F.lit(0.5 if shares[0] is None else float(shares[0]))
    table = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=1).fit(table)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    chosen = [f"rule_{i}" for i in range(len(rules))]
    held = examples.select("label", *(rule_column(rule).alias(name) for rule, name in zip(rules, chosen, strict=True)))
    held = VectorAssembler(inputCols=chosen, outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(held)
    terms = (float(weight) * rule_column(rule)
             for rule, weight in zip(rules, model.coefficients.toArray(), strict=True) if weight)
    return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(float(model.intercept)))))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``id`` and ``score`` of every row of ``docs``, fitted to at most ``fit_rows`` labelled rows."""
    statistics = stored(text_statistics(docs, id_col, text_col))
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(fit_rows))
    return statistics.select("id", fit_rules(stored(statistics.join(known, "id"))).alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the rows, by id, is held out from fitting."""
    docs, labels = (read_input(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 4) == 2
    scores = score_quality(docs, labels.where(~held_out)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
