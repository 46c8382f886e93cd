"""Quality classifier learnt from trusted positives and unlabelled web text.

The model is linear in features of a text's form. It minimises the non-negative unbiased
risk of positive-unlabelled learning: with class prior ``p``, positives ``P`` and unlabelled
rows ``U``,

    p * mean(loss(P, +1)) + max(0, mean(loss(U, -1)) - p * mean(loss(P, -1)))

so that no text has to be labelled as bad. The prior is the share of good rows among the
labelled ones. Fitting uses bounded samples chosen by hash; scoring covers every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cerrado.llm import words as W
from cerrado.llm.quality_rules import rule_counts

#: Kinds of bytes whose neighbourhood counts are features; bytes not listed are kind 0.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:", b"!?", b"\"'`", b"()[]{}", b"-_/\\", b"|", b"#$%&*+=~^", b"<>@", bytes(range(128, 256)))


class QualityModel(NamedTuple):
    """Weights of the standardised features, the last one for the constant."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_features(piece: W.Piece) -> np.ndarray:
    """One row of features per text: shares of neighbouring byte kinds, and shape of words and lines."""
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(KINDS, 1):
        kind[list(members)] = i
    n_kinds, n, offsets = len(KINDS) + 1, piece.size, piece.offsets
    row = np.repeat(np.arange(n), np.diff(offsets))
    k = kind[piece.data]
    inner = row[1:] == row[:-1]
    pairs = np.bincount(((row[1:] * n_kinds + k[1:]) * n_kinds + k[:-1])[inner], minlength=n * n_kinds**2)
    pairs = pairs.reshape(n, n_kinds**2) / np.maximum(np.diff(offsets), 1)[:, None]

    words = W.words_of(piece, W.byte_map())
    counts = rule_counts(piece, words)
    per_word = np.maximum(counts["n_words"], 1)
    order = np.lexsort((words.hash, words.row))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (words.row[order][1:] != words.row[order][:-1])
    distinct = np.bincount(words.row[order][fresh], minlength=n)
    shape = [
        np.log1p(counts["n_words"]),
        distinct / per_word,
        distinct / np.sqrt(per_word),
        counts["word_chars"] / per_word,
        counts["n_symbols"] / per_word,
        counts["n_repeat_words"] / per_word,
        np.log1p(counts["n_dup_lines"]),
    ]
    return np.column_stack([np.sqrt(pairs), *shape]).astype(np.float32)


def fit_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk by gradient steps with momentum and scaled steps (Adam)."""
    both = np.concatenate([positive, unlabelled]).astype(np.float64)
    mean, scale = both.mean(0), both.std(0) + 1e-3

    def standard(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))]).astype(np.float32)

    p, u = standard(positive), standard(unlabelled)
    w, first, second = (np.zeros(p.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        negative_risk = np.logaddexp(0, u @ w).mean() - prior * np.logaddexp(0, p @ w).mean()
        as_negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        gradient = -as_negative if negative_risk < 0 else prior * (p.T @ (sp - 1)) / len(p) + as_negative
        gradient = gradient + decay * w
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w = (w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return QualityModel(mean, scale, w, prior)


def _sample(ids: DataFrame, limit: int) -> list[int]:
    """At most ``limit`` distinct ids, the first by a hash."""
    ids = ids.where("doc_id is not null").select("doc_id").distinct()
    return [r[0] for r in ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()]


def fit(docs: DataFrame, labels: DataFrame, max_positive: int = 8_000, max_unlabelled: int = 16_000) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) and the texts of ``docs``.

    At most ``max_positive`` documents labelled good and ``max_unlabelled`` documents of any
    kind are read for fitting; these bounds also bound what reaches the driver. A document with
    contradicting labels counts as not good. Without positives the model scores 0.5 throughout.
    """
    judged = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = judged.agg(F.avg("quality")).first()[0]
    good = _sample(judged.where("quality = 1"), max_positive)
    any_kind = _sample(docs, max_unlabelled)
    sampled = docs.sparkSession.createDataFrame([(i,) for i in {*good, *any_kind}], "doc_id long")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch.column("text")):
                ids = batch.column("doc_id").slice(piece.first, piece.size)
                rows = [x.tobytes() for x in text_features(piece)]
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(rows, pa.binary())], ["doc_id", "x"])

    # The sample has at most max_positive + max_unlabelled ids, so it can be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id", "left_semi")
    # Of different texts under one id always the same one counts.
    one = rows.mapInArrow(features, "doc_id long, x binary").groupBy("doc_id").agg(F.min("x").alias("x"))
    found = {r.doc_id: np.frombuffer(r.x, np.float32) for r in one.collect()}
    p, u = ([found[i] for i in ids if i in found] for ids in (good, any_kind))
    if not p or not u:
        n = text_features(next(W.pieces(pa.array([""])))).shape[1]
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n + 1), 0.5)
    return fit_risk(np.array(p), np.array(u), min(max(prior, 0.01), 0.99))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row of ``docs``; all its columns stay.

    An earlier ``score`` column is replaced. Null and empty texts are scored as texts without words.
    """
    schema = T.StructType([*docs.drop("score").schema, T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(text_features(piece)) for piece in W.pieces(batch.column("text"))]
            scores = pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.drop("score").mapInArrow(score, schema)
