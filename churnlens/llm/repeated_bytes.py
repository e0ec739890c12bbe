"""Removal of byte strings that occur earlier in the corpus, found by suffix sorting.

Suffixes that start in a repeated stretch of text are sorted up to the length of
the strings searched, deep and shallow: a multikey quicksort separates most of
them within their first bytes, and the groups that agree beyond that are ordered
by a blind trie, which compares each suffix with one other in full.  Equal
strings end up side by side.  Where a stretch has few variants, it is enough to
sort one suffix of each, and one of the text before it, read backwards: what two
variants have in common follows from how far neighbours in these orders agree.  :mod:`churnlens.llm.repeats` finds the stretches,
so no task sorts the suffixes of the corpus.

Defined results: a null text is empty; a text shorter than the string length is
kept; every occurrence but the first goes, also where occurrences overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.repeats import Compare, byte_values, covered, keyed, repeated_ranges

WINDOW_BYTES = 100
BLOCK_BYTES = 24

#: Bytes compared at a time, and the depth at which the quicksort hands over to the tries.
STEP, SHALLOW = 8, 24


def shallow_sort(suffixes: list[bytes], depth: int = 0) -> Iterator[list[bytes]]:
    """Multikey quicksort: groups in order, each of suffixes that agree to the shallow depth."""
    if len(suffixes) < 2 or depth >= SHALLOW:
        if suffixes:
            yield suffixes
        return
    keys = [s[depth : depth + STEP] for s in suffixes]
    pivot = keys[len(keys) // 2]
    if keys.count(pivot) == len(keys):
        yield from shallow_sort(suffixes, depth + STEP)
        return
    yield from shallow_sort([s for s, k in zip(suffixes, keys) if k < pivot], depth)
    yield from shallow_sort([s for s, k in zip(suffixes, keys) if k == pivot], depth + STEP)
    yield from shallow_sort([s for s, k in zip(suffixes, keys) if k > pivot], depth)


def _agree(a: bytes, b: bytes, start: int) -> int:
    """Length to which two strings that agree up to ``start`` agree."""
    end = min(len(a), len(b))
    while start + STEP <= end and a[start : start + STEP] == b[start : start + STEP]:
        start += STEP
    while start < end and a[start] == b[start]:
        start += 1
    return start


def trie_order(suffixes: list[bytes]) -> list[tuple[bytes, int]]:
    """Distinct suffixes in order, with their counts, by a blind trie.

    A node is ``[depth, children by byte]`` and a leaf ``(suffix, count)`` in a
    list of its own.  A search looks at the branching bytes only and ends at some
    leaf; one comparison with that leaf then tells where the suffix belongs.
    """
    root: list = [suffixes[0], 1]
    for suffix in suffixes[1:]:
        node = root
        while isinstance(node[1], dict):
            byte = suffix[node[0]] if node[0] < len(suffix) else -1
            node = node[1].get(byte) or next(iter(node[1].values()))
        if node[0] == suffix:
            node[1] += 1
            continue
        depth, leaf, node = _agree(suffix, node[0], 0), node[0], root
        while isinstance(node[1], dict) and node[0] < depth:
            below = node[1].get(suffix[node[0]] if node[0] < len(suffix) else -1)
            node = below
        if isinstance(node[1], dict) and node[0] == depth:
            node[1][suffix[depth] if depth < len(suffix) else -1] = [suffix, 1]
        else:
            node[:] = [depth, {leaf[depth] if depth < len(leaf) else -1: node[:], suffix[depth] if depth < len(suffix) else -1: [suffix, 1]}]
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node[1], dict):
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            out.append((node[0], node[1]))
    return out


def repeated_suffixes(suffixes: list[bytes]) -> set[bytes]:
    """The strings that occur twice or more."""
    return {suffix for group in shallow_sort(suffixes) if len(group) > 1 for suffix, n in trie_order(group) if n > 1}


def agreement(suffixes: list[bytes]) -> Callable[[int, int], int]:
    """How far two of the suffixes agree, from their order and where its neighbours part."""
    order = [suffix for group in shallow_sort(suffixes) for suffix, _ in trie_order(group)]
    rank = {suffix: i for i, suffix in enumerate(order)}
    part = [_agree(a, b, 0) for a, b in zip(order, order[1:])]
    ranks = [rank[suffix] for suffix in suffixes]

    def agree(i: int, j: int) -> int:
        low, high = sorted((ranks[i], ranks[j]))
        return min(part[low:high]) if low < high else len(suffixes[i])

    return agree


#: Up to this many variants of a stretch are compared by pairs; of more, all suffixes are sorted.
FEW = 12


def _comparer(window: int) -> Compare:
    def compare(stretches: list[bytes], counts: list[int], places: list[int]) -> list[list[int]]:
        if len(stretches) <= FEW:
            after = agreement([data[place:] for data, place in zip(stretches, places)])
            before = agreement([data[:place][::-1] for data, place in zip(stretches, places)])
            out = []
            for i, (n, place) in enumerate(zip(counts, places)):
                # A window that starts at w has place - w bytes before the block; both parts must agree with an earlier one.
                spans = [range(max(0, place - before(i, j)), min(n - 1, place + after(i, j) - window) + 1) for j in range(i)]
                out.append(sorted(set().union(*spans)))
            return out
        own = [[data[i : i + window] for i in range(n)] for data, n in zip(stretches, counts)]
        often = repeated_suffixes([suffix for suffixes in own for suffix in suffixes])
        seen, out = set(), []
        for suffixes in own:
            found = [(i, suffix) for i, suffix in enumerate(suffixes) if suffix in often] if often else []
            out.append([i for i, suffix in found if suffix in seen])
            seen.update(suffix for _, suffix in found)
        return out

    return compare


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, block: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``kept``, a struct of the bytes left and three counts."""
    found = repeated_ranges(keyed(docs), byte_values, lambda data: lambda start, end: data[start:end], window, block, _comparer(window))

    @F.arrow_udf("data binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def kept(values: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(values, found):
            data = (text.as_py() or "").encode()
            if own.is_valid:
                gone = covered(own, len(data))
                left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((left, len(data), len(data) - len(left), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0))))
            else:
                out.append((data, len(data), 0, 0))
        names = ("data", "n_bytes", "n_removed", "n_spans")
        return pa.StructArray.from_arrays([pa.array([row[i] for row in out], pa.binary() if i == 0 else pa.int64()) for i in range(4)], names)

    doc_id = F.when(F.col("doc") != -(2**63), F.col("doc")).alias("doc_id")
    return found.select(doc_id, kept("text", "ranges").alias("kept"))


def byte_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, how many were removed in how many runs, and a digest of the rest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.data", 256).alias("kept_sha256"))
