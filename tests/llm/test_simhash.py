"""SimHash groups, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from churnlens.llm import simhash


def groups(values: dict, bits: int) -> dict:
    parent = {key: key for key in values}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {key: root(key) for key in values}


def test_documents_are_grouped_as_by_all_pairs(docs):
    docs = docs.where("doc_id is not null")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    expected = groups({doc: r["print"] & (2**64 - 1) for doc, r in found.items()}, 2)
    assert {doc: r.component_id for doc, r in found.items()} == expected
    assert found[40].component_id == 0 and found[47].component_id == 46  # a copy; null and empty texts


def test_small_shards_lose_no_link(spark):
    """Fingerprints with planted neighbours, in shards far smaller than their number."""
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(500)]
    near = [v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in base[:200]]
    signed = np.array(base + near, np.uint64).view(np.int64).tolist()
    points = spark.createDataFrame([(v,) for v in signed], "point bigint")
    dealt: dict = {}
    for row in simhash.shards(points, 2, size=100).collect():
        dealt.setdefault(row.point, set()).add(row.shard)
    assert all(dealt[a] & dealt[b] for a, b in zip(signed, signed[500:]))
    assert len(set().union(*dealt.values())) > 5


def test_no_point_with_a_partner_is_set_aside(spark):
    rng = random.Random(5)
    alone = [rng.getrandbits(64) for _ in range(3000)]
    near = [v ^ 1 << i % 64 ^ 1 << 5 * i % 64 for i, v in enumerate(alone[:300])]
    signed = np.array(alone + near, np.uint64).view(np.int64).tolist()
    left = {row.point for row in simhash.with_partners(spark.createDataFrame([(v,) for v in signed], "point bigint").distinct(), 2).collect()}
    different = {i for i in range(300) if alone[i] != near[i]}
    assert {signed[i] for i in different} | {signed[3000 + i] for i in different} <= left
    assert len(left) < 700


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
