"""Hard negatives for contrastive training: rows of another label that score just below a true match.

Rows of a shard are found through an inverted multi-index. Vectors are cut into two halves, each half
has its own codebook, and a pair of codewords forms a cell. What an anchor can score in a cell is at most
the sum of two half bounds: its product with the codeword, plus its length times the radius of the codeword's
rows. A heap walks the cells by falling sum of the two sorted lists of half bounds, and the walk ends once no row
of the remaining cells can change the answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.tables import written
from cerrado.llm.vector_blocks import best_per_group, finite, matrix, one_per_id, search_in_blocks

#: Codewords of a half, rows of a shard that they are fitted on at most, and rounds of that fit.
CODEWORDS, SAMPLE_ROWS, ROUNDS = 16, 4096, 5
#: Rows that are scored before the first look at the answer; doubled each time.
FIRST_ROWS = 1024


def _codewords(half: np.ndarray) -> np.ndarray:
    """Codewords by k-means on evenly spaced rows; every row of the shard is assigned to one of them later."""
    sample = half[np.linspace(0, len(half) - 1, min(len(half), SAMPLE_ROWS)).astype(int)]
    words = np.unique(sample[:: max(len(sample) // CODEWORDS, 1)][:CODEWORDS], axis=0)
    for _ in range(ROUNDS):
        code = _assigned(sample, words)
        for i in np.unique(code):
            words[i] = sample[code == i].mean(axis=0)
    return words


def _assigned(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (half @ words.T - np.square(words).sum(1) / 2).argmax(axis=1)


class MultiIndex:
    """Rows of a shard by cell."""

    def __init__(self, vectors: np.ndarray):
        self.cut = vectors.shape[1] // 2
        halves = vectors[:, : self.cut], vectors[:, self.cut :]
        self.words = [_codewords(h) for h in halves]
        codes = [_assigned(h, w) for h, w in zip(halves, self.words)]
        self.radii = []
        for half, words, code in zip(halves, self.words, codes):
            radius = np.zeros(len(words))
            np.maximum.at(radius, code, np.linalg.norm(half - words[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(self.words[1]) + codes[1]
        #: Row numbers cell by cell, where each cell begins, and the vectors in that order.
        self.order = np.argsort(cell, kind="stable")
        self.begins = np.searchsorted(cell[self.order], np.arange(len(self.words[0]) * len(self.words[1]) + 1)).tolist()
        self.vectors = vectors[self.order]

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the most that each anchor can score with the rows of each codeword."""
        halves = anchors[:, : self.cut], anchors[:, self.cut :]
        return [h @ w.T + np.linalg.norm(h, axis=1)[:, None] * r for h, w, r in zip(halves, self.words, self.radii)]

    def walk(self, anchor: np.ndarray, upper: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Row numbers, their scores, and the most that a row not yet given can score."""
        sorted_words = [np.argsort(-u, kind="stable").tolist() for u in upper]
        first, second = ([-u[i] for i in s] for u, s in zip(map(np.ndarray.tolist, upper), sorted_words))
        heap, wanted = [(first[0] + second[0], 0, 0)], FIRST_ROWS
        slack = 1e-9 * (1 + abs(first[0]) + abs(second[0]))
        while heap:
            spans, count = [], 0
            while heap and count < wanted:
                _, i, j = heapq.heappop(heap)
                if j + 1 < len(second):
                    heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(first):
                    heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
                cell = sorted_words[0][i] * len(second) + sorted_words[1][j]
                begin, end = self.begins[cell], self.begins[cell + 1]
                if begin < end:
                    spans.append((begin, end))
                    count += end - begin
            wanted *= 2
            if spans or not heap:
                scores = [self.vectors[a:b] @ anchor for a, b in spans]
                found = [self.order[a:b] for a, b in spans]
                yield np.concatenate([self.order[:0], *found]), np.concatenate([np.zeros(0), *scores]), slack - heap[0][0] if heap else -np.inf


def best_positives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: tuple, upper: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the best ``most`` other rows with the anchor's label."""
    own_id, own_label, vector = anchor
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    for found, score, bound in index.walk(vector, upper):
        same = (labels[found] == own_label) & (ids[found] != own_id)
        rows, scores = np.r_[rows, found[same]], np.r_[scores, score[same]]
        top = best_per_group(np.zeros(len(rows)), scores, ids[rows], most)
        rows, scores = rows[top], scores[top]
        if len(rows) == most and scores[-1] > bound:
            break
    return rows, scores


def best_in_windows(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor: tuple, upper: list[np.ndarray], windows: np.ndarray, percent: int, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window, numbered: the best ``most`` rows of another label that score ``percent`` to 100 per cent of it."""
    _, own_label, vector = anchor
    rows, scores, still = np.zeros(0, np.int64), np.zeros(0), dict(enumerate(windows.tolist()))
    for found, score, bound in index.walk(vector, upper):
        other = (labels[found] != own_label) & (100 * score >= percent * windows.min()) & (score <= windows.max())
        rows, scores = np.r_[rows, found[other]], np.r_[scores, score[other]]
        for number, top in list(still.items()):
            within = np.flatnonzero((scores <= top) & (100 * scores >= percent * top))
            # Certain once enough rows beat all that are left, or nothing that is left reaches the window.
            if np.count_nonzero(scores[within] > bound) >= most or 100 * bound < percent * top:
                best = within[best_per_group(np.zeros(len(within)), scores[within], ids[rows[within]], most)]
                yield number, rows[best], scores[best]
                del still[number]
        if not still:
            break


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    shard_rows: int | None = None,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score no higher.

    Both tables have ``vec_id``, ``vector`` and ``label``; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down, and a score is the inner product of two such vectors (exact below 2**53).
    An anchor's positives are the other rows of its label with the highest scores. Negatives have
    another label and a score between ``min_percent`` per cent of the positive's and the positive's own. Ties go to
    the smaller id. Returned are ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a pair without negatives has no row.

    Rows take no part if their id or label is null, or their vector is null, empty, of another length than most, or has null
    or non-finite components. Rows of one id count as one, with the smallest of their vectors and labels. Empty tables give an
    empty result.
    """

    def usable(table: DataFrame) -> DataFrame:
        whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("vector")).select("vec_id", "label", whole.alias("vector"))

    def opened(asked: pa.Table, given: pa.Table):
        """An index of the shard, and each anchor with its bounds."""
        given, vectors = one_per_id(given.sort_by("label"))
        index, queries = MultiIndex(vectors), matrix(asked)
        anchors = zip(asked.column("vec_id").to_pylist(), asked.column("label").to_pylist(), queries)
        return index, given.column("vec_id").to_numpy(), given.column("label").to_numpy(), zip(anchors, zip(*index.half_bounds(queries)))

    def find_positives(asked: pa.Table, given: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and given.num_rows:
            index, ids, labels, anchors = opened(one_per_id(asked.sort_by("label"))[0], given)
            for anchor, upper in anchors:
                found, scores = best_positives(index, ids, labels, anchor, upper, positives)
                out += [(anchor[0], i, int(s)) for i, s in zip(ids[found].tolist(), scores)]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asked: pa.Table, given: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and given.num_rows:
            index, ids, labels, anchors = opened(asked, given)
            for (anchor, upper), matches in zip(anchors, asked.column("matches").to_pylist()):
                windows = np.array([m["positive_score"] for m in matches], np.float64)
                for number, found, scores in best_in_windows(index, ids, labels, anchor, upper, windows, min_percent, negatives):
                    match = matches[number]
                    out += [(anchor[0], match["positive_id"], match["positive_score"], i, int(s)) for i, s in zip(ids[found].tolist(), scores)]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def best(table: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return table.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= most)

    rows, anchors = usable(rows), usable(anchors)
    matched = search_in_blocks(anchors, rows, find_positives, "anchor_id long, positive_id long, positive_score long", shard_rows)
    matches = best(matched, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("matches"))
    one = anchors.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("a")).select("vec_id", "a.*")
    asked = one.join(matches.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = search_in_blocks(written(asked), rows, find_negatives, schema, shard_rows)
    return best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)
