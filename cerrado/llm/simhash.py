"""Near-duplicate documents by SimHash, searched with Burkhard-Keller trees.

Two fingerprints that differ in at most ``radius`` bits agree in all but ``radius`` of
``radius + 2`` bit blocks. Each distinct fingerprint is therefore sent to one shard per choice
of two agreeing blocks, and every link lies within a shard. A shard's tree keys each child by
its integer Hamming distance to the parent; a search follows only the edges within the radius.
A shard reports one link per fingerprint to its local group, never all pairs, and the groups
are then joined across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.tables import written

BITS = 64
#: Pairs of (query, node) compared at once in a tree; a larger frontier is worked off in parts.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the shingles of a text: bit set where more than half of the XXH64 values have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number, of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fp long")


class Trees:
    """Burkhard-Keller trees of many shards at once: node arrays and child links keyed by distance."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """``shard`` numbers the shards 0, 1, ...; entries of a shard stand together."""
        self.value, n = value, len(value)
        self.root = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        parent, edge = np.zeros(n, np.int64), np.zeros(n, np.int64)
        rest = np.setdiff1d(np.arange(n), self.root, assume_unique=True)
        above = self.root[shard[rest]]
        while len(rest):
            # All that stand at one distance from their parent form a subtree; its first becomes the child.
            distance = np.bitwise_count(value[rest] ^ value[above]).astype(np.int64)
            key = above * (BITS + 1) + distance
            keys, first, group = np.unique(key, return_index=True, return_inverse=True)
            child = rest[first]
            parent[child], edge[child] = above[first], distance[first]
            below = np.ones(len(rest), bool)
            below[first] = False
            rest, above = rest[below], child[group][below]
        # Children sorted by (parent, edge), so that an edge range of a parent is a slice.
        inner = np.setdiff1d(np.arange(n), self.root, assume_unique=True)
        code = parent[inner] * (BITS + 1) + edge[inner]
        order = np.argsort(code)
        self.child, self.code = inner[order], code[order]

    def within(self, query: np.ndarray, start: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query entry, node) at most ``radius`` bits apart, each query from its tree's root."""
        work = [(query[i : i + FRONTIER], start[i : i + FRONTIER]) for i in range(0, len(query), FRONTIER)]
        while work:
            q, node = work.pop()
            distance = np.bitwise_count(self.value[q] ^ self.value[node]).astype(np.int64)
            near = distance <= radius
            yield q[near], node[near]
            low = np.searchsorted(self.code, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.code, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            count = high - low
            total = int(count.sum())
            if total:
                ahead = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(total)
                q, node = np.repeat(q, count), self.child[ahead]
                work += [(q[i : i + FRONTIER], node[i : i + FRONTIER]) for i in range(0, total, FRONTIER)]


def _roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest member of each group, by merging linked entries until nothing changes."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
            while (root[root] != root).any():
                root = root[root]
    return root


def _shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of each fingerprint to the first of its group within a shard; rows come sorted by shard."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        value = part["fp"].to_numpy().view(np.uint64)
        shard = np.cumsum(np.r_[0, np.diff(part["shard"].to_numpy()) != 0])
        trees = Trees(shard, value)
        root = _roots(len(value), trees.within(np.arange(len(value)), trees.root[shard], radius))
        linked = root != np.arange(len(value))
        return pd.DataFrame({"a": value[linked].view(np.int64), "b": value[root[linked]].view(np.int64)})

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        # The last shard of a batch may go on in the next one.
        cut = int(np.searchsorted(batch["shard"].to_numpy(), batch["shard"].iloc[-1]))
        if cut:
            yield links(pd.concat([*held, batch.iloc[:cut]], ignore_index=True))
            held = []
        held.append(batch.iloc[cut:])
    if held:
        yield links(pd.concat(held, ignore_index=True))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``radius`` bits apart."""
    blocks = radius + 2
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    unsigned = [F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(bounds, bounds[1:])]
    shards = [F.xxhash64(F.lit(i), unsigned[x], unsigned[y]) for i, (x, y) in enumerate(combinations(range(blocks), 2))]
    spread = prints.select("fp").distinct().select("fp", F.explode(F.array(*shards)).alias("shard"))
    sorted_shards = spread.repartition("shard").sortWithinPartitions("shard", "fp")
    return sorted_shards.mapInPandas(lambda batches: _shard_links(batches, radius), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest connected node) for every node in ``links`` (``a``, ``b``).

    Each round points the larger neighbours of every node at its smallest one, then does the
    same with the smaller neighbours; a chain of links shortens to a star in a number of rounds
    that grows with the logarithm of its length. Rounds are written to the checkpoint folder.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        after = written(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = after.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return after.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
        edges = after


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fp`` and ``component_id`` per row of ``docs``.

    Words are separated by ASCII white space and A-Z are lower-cased; a text of fewer than
    ``shingle_words`` words is one shingle, and one without words (or null) has fingerprint 0.
    Documents whose fingerprints differ in at most ``radius`` bits are linked, links chain, and
    ``component_id`` is the smallest ``doc_id`` of the group. Repeated rows are returned each.
    """
    prints = written(with_fingerprint(docs, shingle_words))
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected(fingerprint_links(prints, radius))
    grouped = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(lowest, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select("doc_id", "fp", "component_id")
