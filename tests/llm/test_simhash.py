"""Fingerprints and groups against plain versions in Python."""

import random
import re

import pytest
import xxhash

from cerrado.llm.simhash import connected, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in prints}


def test_documents(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(200)) for _ in range(20)]
    near = [b.replace(" a ", " A ", 1) + rng.choice(["", " x", "\n"]) for b in base for _ in range(4)]
    texts = [None, "", " \n", "É one", "one two", "ONE two", "a b c", *base, *near, *near[:9]]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: fingerprint(t, 3) for i, t, _ in rows} == prints
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert {r.doc_id: r.component_id for r in out} == plain_groups(prints)


def test_every_link_within_the_radius_is_found(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    # Crowded shards: many values that share most of their bits, and chains of small steps.
    values = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(30)}
    values |= {seeds[0] ^ rng.getrandbits(12) for _ in range(300)}
    numbered = dict(enumerate(sorted(values, key=lambda v: v - 2**64 if v >= 2**63 else v)))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in numbered.values()]
    roots = {r.node: r.root for r in connected(fingerprint_links(spark.createDataFrame(signed, "fp long"), 2)).collect()}
    expected = plain_groups(numbered)
    assert {i: roots.get(signed[i][0], signed[i][0]) for i in numbered} == {i: signed[r][0] for i, r in expected.items()}


@pytest.mark.parametrize("length", [2, 50])
def test_a_chain_becomes_one_group(spark, length):
    links = spark.createDataFrame([(i, i + 1) for i in range(length)], "a long, b long")
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(length + 1)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
