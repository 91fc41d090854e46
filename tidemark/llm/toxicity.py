"""Toxic documents, scored by a recurrent network over all overlapping windows of their text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import recurrent, words
from tidemark.llm.tables import documents, fold, stored
from tidemark.session import read_input

THRESHOLD = 0.7
# Most labelled rows to train on, chosen by a hash of their id.
FIT_ROWS = 3000
# The windows to train on are chosen anew in every round: this many of each text.
ROUNDS, ROUND_STEPS, PICKED = 6, 40, 8


def _picked(batches: Iterator[pa.RecordBatch], weights: Broadcast, turn: int) -> Iterator[pa.RecordBatch]:
    """Windows of each text as table rows in bytes: half of them its highest ones of all, the others at random."""
    for batch in batches:
        out = []
        for _, offsets, data in words.blocks(batch["text"], 1 << 20):
            found = recurrent.split(offsets, data)
            rows = np.concatenate([recurrent.word_rows(found), np.zeros((1, recurrent.FEATURES), np.int32)])
            text, start, end, logit = recurrent.window_logits(weights.value, rows[:-1], found.first)
            for mine in np.split(np.arange(len(text)), np.searchsorted(text, np.arange(1, len(offsets) - 1))):
                mine = mine[np.argsort(-logit[mine], kind="stable")]
                others = np.random.default_rng([turn, len(mine)]).permutation(mine[PICKED // 2:])
                mine = np.concatenate([mine[:PICKED // 2], others[:PICKED - PICKED // 2]])
                at = start[mine][:, None] + np.arange(recurrent.WINDOW)
                out.append(rows[np.where(at < end[mine][:, None], at, len(rows) - 1)].astype(np.uint16).tobytes())
        yield pa.record_batch([pa.array(out, pa.binary()), batch["label"]], ["windows", "label"])


def fit_text_classifier(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                        text_col: str = "text", fit_rows: int = FIT_ROWS) -> recurrent.Weights:
    """Train on at most ``fit_rows`` labelled rows; without any label the weights stay as drawn.

    Every round, executors score all windows of these texts and return the few from which the
    network learns next, so a passage is found wherever it stands in a long text, and windows that
    are rated too high are corrected. Null texts are empty; rows and labels without an id are left out.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(fit_rows))
    texts = stored(documents(docs, id_col, text_col).join(stored(known, hint=True), "id").select("text", "label"))
    trainer = recurrent.Trainer()
    for turn in range(ROUNDS):
        trainer.train(*_examples(texts, trainer.weights, turn), ROUND_STEPS)
    return trainer.weights


def _examples(texts: DataFrame, weights: recurrent.Weights, turn: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The picked windows of each text, and the labels, in an order that does not depend on tasks."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)
    rows = sorted(texts.mapInArrow(partial(_picked, weights=shared, turn=turn), "windows binary, label int").collect())
    shared.destroy()
    shape = (-1, recurrent.WINDOW, recurrent.FEATURES)
    return [np.frombuffer(r["windows"], np.uint16).reshape(shape) for r in rows], np.array([r["label"] for r in rows])


def _score(batches: Iterator[pa.RecordBatch], weights: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = []
        for _, offsets, data in words.blocks(batch["text"], 1 << 20):
            found = recurrent.split(offsets, data)
            scores.append(recurrent.score(weights.value, recurrent.word_rows(found), found.first))
        yield pa.record_batch([batch["id"], pa.array(np.concatenate([np.empty(0), *scores]))], ["id", "score"])


def score_texts(docs: DataFrame, weights: recurrent.Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row: the chance of the label in its highest window.

    Null and empty texts get the score of an empty window. Rows without an id are left out; a
    repeated row is scored again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return documents(docs, id_col, text_col).mapInArrow(partial(_score, weights=shared), "id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that a classifier trained on ``labels.toxic`` rejects."""
    weights = fit_text_classifier(docs, labels, "toxic", id_col, text_col)
    rejected = stored(score_texts(docs, weights, id_col, text_col).where(F.col("score") >= THRESHOLD)
                      .select(F.col("id").alias(id_col)), hint=True)
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the rows, by id, is held out from training."""
    docs, labels = (read_input(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 3) == 1
    scores = score_texts(docs, fit_text_classifier(docs, labels.where(~held_out), "toxic")).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
