"""SimHash near-duplicates: fingerprints linked by Hamming distance through vantage-point shards.

Distinct fingerprints are split like a vantage-point tree, in Spark: every shard
that is too large takes one of its points as vantage point and its members'
distances decide their ring.  By the triangle inequality, two fingerprints at
distance ``d`` differ by at most ``d`` in their distance to the vantage point, so
a point within half of that of a ring's border goes to both rings, and each
close pair meets in some shard.  There, an exact search compares only points
whose distances to one more vantage point allow a match.

Fingerprints that agree with no other in enough of their pieces are set aside
before, so the tree holds only those that may have a partner.

A shard returns one link per linked fingerprint, never all pairs of a group, and
connected components join the shards' groups.

Defined results: a null or empty text has fingerprint zero, linked like any
other; repeated rows share a component; a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.graph import connected_components

#: Fingerprints that one shard should hold at most; larger ones are split while that helps.
SHARD_POINTS = 8192


def simhash(text: str | None, shingle: int) -> int:
    """64 bits: each set if more than half of the shingles' hashes have it set."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    join, hashed = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([hashed(join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of ASCII-lower-cased words, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle) for text in texts], pa.int64())

    return prints(text)


def linked_groups(points: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Groups of two or more fingerprints that are connected by distances of at most ``bits``."""
    points = np.unique(points.astype(np.int64)).view(np.uint64)
    away = np.bitwise_count(points ^ points[0]) if len(points) else points
    order = np.argsort(away, kind="stable")
    points, away = points[order], away[order].astype(np.int64)
    linked = np.zeros(len(points), bool)
    for at in range(0, len(points), 256):
        rows = points[at : at + 256]
        end = np.searchsorted(away, away[min(at + 255, len(points) - 1)] + bits, "right")
        near = np.bitwise_count(rows[:, None] ^ points[None, at:end]) <= bits
        near[np.arange(len(rows)), np.arange(len(rows))] = False
        linked[at : at + 256] |= near.any(1)
        linked[at:end] |= near.any(0)
    rest = points[linked]
    while len(rest):
        group, frontier, rest = [rest[:1]], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            reached = np.bitwise_count(rest ^ frontier[0]) <= bits
            group.append(rest[reached])
            frontier, rest = np.concatenate([frontier[1:], rest[reached]]), rest[~reached]
        yield np.concatenate(group).view(np.int64)


def with_partners(points: DataFrame, bits: int) -> DataFrame:
    """The points that may have another within ``bits``.

    Cut into ``bits + 3`` pieces, two such points agree in three of them at least, so a
    point that shares no three pieces with another is alone.  Most are, and only the rest
    has to be searched.
    """
    borders = [64 * i // (bits + 3) for i in range(bits + 4)]
    pieces = [(1 << end) - (1 << start) for start, end in zip(borders, borders[1:])]
    masks = np.array([sum(chosen) for chosen in combinations(pieces, 3)], np.uint64).view(np.int64).tolist()
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("point").bitwiseAND(mask).alias("value")) for i, mask in enumerate(masks)))
    keyed = points.select("point", F.explode(keys).alias("key")).select("point", "key.*")
    shared = keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    return keyed.join(shared, ["mask", "value"], "left_semi").select("point").distinct()


def shards(points: DataFrame, bits: int, size: int = SHARD_POINTS) -> DataFrame:
    """``(shard, point)``: each pair of points within ``bits`` shares at least one shard.

    Splitting ends when no shard is above ``size`` or splits no longer shrink
    the largest; a shard that stays large is searched whole.
    """
    split = points.select(F.lit(0).cast("long").alias("shard"), "point")
    largest = None
    while True:
        sizes = split.groupBy("shard").agg(F.count("*").alias("n"), F.min_by("point", F.xxhash64("point")).alias("vantage"))
        now = sizes.agg(F.max("n")).first()[0] or 0
        if now <= size or (largest and now > 0.9 * largest):
            return split
        largest = now
        away = F.bit_count(F.col("point").bitwiseXOR(F.col("vantage")))
        placed = split.join(sizes.where(F.col("n") > size), "shard", "left").withColumn("away", away)
        radii = placed.where("vantage is not null").groupBy("shard").agg(F.percentile_approx("away", [0.25, 0.5, 0.75], 1000).alias("radii"))
        half = (bits + 1) // 2
        ring = lambda d: F.size(F.filter("radii", lambda r: r < d))
        rings = F.when(F.col("radii").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(ring(F.col("away") - half), ring(F.col("away") + half)))
        split = placed.join(radii, "shard", "left").select("shard", "point", F.explode(rings).alias("ring"))
        split = split.select(F.when(F.col("ring") < 0, F.col("shard")).otherwise(F.xxhash64("shard", "ring")).alias("shard"), "point").checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``print`` (signed 64 bits) and ``component_id``, the smallest ``doc_id`` it is linked to."""
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")).checkpoint()
    points = prints.select(F.col("print").alias("point")).distinct()

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"src": group.min(), "dst": group[group != group.min()]}) for group in linked_groups(shard["point"].to_numpy(), bits)]
        return pd.concat(found) if found else pd.DataFrame({"src": [], "dst": []}, dtype="int64")

    edges = shards(with_partners(points, bits).checkpoint(), bits, shard_points).groupBy("shard").applyInPandas(links, "src bigint, dst bigint")
    labels = connected_components(edges).select(F.col("node").alias("print"), "label")
    # Components are settled among distinct fingerprints; documents take part in the last join only, where a common one can be split.
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labelled = firsts.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    components = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(components, "label").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def hex_print(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its component, for 3-word shingles and 2 bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", hex_print(F.col("print")).alias("fingerprint"), "component_id")
