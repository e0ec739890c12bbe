"""Passages that start earlier in the corpus: the steps shared by removing repeated words and repeated bytes.

A text is a row of units, words or bytes, and a window is a fixed number of
them.  Comparing all windows would move the corpus many times over.  Instead,
each window answers to one short block inside it, the one with the smallest
hash.  Equal windows have equal blocks, neighbouring windows mostly share
theirs, and so only one row in several units is dealt out:

1. count the blocks of all texts; a block seen once rules its windows out;
2. for each repeated block, send its windows' stretch of text to the task of
   that block, earliest first;
3. there, equal stretches are settled at once and the others' windows compared
   exactly, by the method the caller gives;
4. bring the repeated ranges back to their texts.

Only hashes and repeated stretches are shuffled, and a task holds the distinct
stretches of one block at a time.  A block that is very common may stand in any
number of different surroundings; its windows are dealt out one by one, by their
own hashes, so that only equal windows meet and one of them is held.

Rows are told apart by ``doc_id`` and text; most shuffled rows name theirs by one
hash of both, their mark.  Repeated rows are one document:
neither is earlier than the other.  A null ``doc_id`` is earlier than all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given the distinct stretches of a block, earliest first, how many windows each has and at which unit
#: its block starts: for each stretch, the windows of which an equal one comes earlier.
Compare = Callable[[list[bytes], list[int], list[int]], list[list[int]]]

#: Stretches of one block that a task compares at most; of a more common block, each window is dealt out by itself.
MANY = 5_000
#: Single windows among which a task settles repeats before they are dealt out.
SETTLED_WINDOWS = 100_000

_FACTOR = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r ")).astype(np.int8)
_LOW = np.uint64(0xFFFFFFFF)
_EVEN = ~np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(2 * n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _range_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of ranges of ``values`` that don't depend on where a range lies."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    hashed = (sums[ends] - sums[starts]) * inverse[: len(sums)][starts]
    hashed ^= hashed >> np.uint64(32)
    hashed *= _MIX
    return hashed ^ hashed >> np.uint64(29)


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words between ASCII white space begin and end."""
    edges = np.flatnonzero(np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=1, append=1))
    return edges[::2], edges[1::2]


def word_values(text: bytes) -> np.ndarray:
    """A number for each word."""
    return _range_hashes(_BYTE_VALUES[np.frombuffer(text, np.uint8)], *word_places(text))


def byte_values(text: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(text, np.uint8)]


def blocks(values: np.ndarray, window: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The blocks that windows answer to: hash, first window, number of windows, and the block's place in the first.

    Of the blocks in a window, the smallest hash counts, leftmost among equals.  Hashes
    are even, which leaves their last bit for a flag.
    """
    if len(values) < window:
        return (np.zeros(0, np.int64),) * 4
    hashed = _range_hashes(values, slice(None, len(values) - block + 1), slice(block, None))
    least = (hashed & ~_LOW) | np.arange(len(hashed), dtype=np.uint64)
    span, width = 1, window - block + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return (hashed[at[first]] & _EVEN).view(np.int64), first, np.diff(first, append=len(at)), at[first] - first


def repeated_ranges(texts: DataFrame, units: Callable[[bytes], np.ndarray], cut: Callable[[bytes], Callable[[int, int], bytes]], window: int, block: int, compare: Compare) -> DataFrame:
    """``texts``, as :func:`keyed` gives them, with ``ranges``: those of units covered by windows that also start earlier, null if there are none.

    ``cut`` gives the bytes of a range of units.
    """

    def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(units((text.as_py() or "").encode()), window, block) for text in batch.column("text")]
            sizes = [len(f[0]) for f in found]
            if sum(sizes):
                marks = np.repeat(batch.column("mark").to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(np.concatenate([f[0] for f in found]))], ["mark", "block"])

    seen = texts.mapInArrow(block_rows, "mark bigint, block bigint")
    # Turning all bits over makes Spark deal out both sides of the join by the new key, so it can split a block that is very common.
    often = seen.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select(F.bitwise_not("block").alias("key"), (F.col("n") > MANY).cast("long").alias("many"))
    # Those of very common blocks are odd.
    hit = F.bitwise_not("key") + F.col("many")
    hits = seen.select("mark", F.bitwise_not("block").alias("key")).join(often, "key").groupBy("mark").agg(F.collect_set(hit).alias("hits"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, single = [], set()
            for doc, mark, text, own in zip(*(batch.column(c) for c in ("doc", "mark", "text", "hits"))):
                if own.is_valid:
                    data = text.as_py().encode()
                    found = blocks(units(data), window, block)
                    hits = own.values.to_numpy()
                    kept = np.isin(found[0], hits & -2)
                    part, doc, mark = cut(data), doc.as_py(), mark.as_py()
                    for h, first, n, place in zip(*(column[kept].tolist() for column in found)):
                        out.append((h, doc, mark, first, n, place, part(first, first + n + window - 1)))
                    single.update(found[0][np.isin(found[0], hits[hits % 2 == 1] - 1)].tolist())
            # What repeats within the batch is settled here, so a common passage does not travel from each of its texts.
            sent, settled = _settled(out, window)
            yield from _stretch_batches([row for row in sent if row[0] not in single], settled)
            windows = []
            for _, doc, mark, first, n, _, data in (row for row in sent if row[0] in single):
                values, part, at = units(data), cut(data), np.arange(n)
                hashes = _range_hashes(values, at, at + window).view(np.int64).tolist()
                windows += [(h, doc, mark, first + i, 1, 0, part(i, i + window)) for i, h in enumerate(hashes)]
                if len(windows) >= SETTLED_WINDOWS:
                    yield from _stretch_batches(*_settled(windows, window))
                    windows = []
            yield from _stretch_batches(*_settled(windows, window))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for _, own in groupby(rows, key=lambda row: row[0]):
            firsts: dict[bytes, list[tuple]] = {}
            for _, doc, mark, first, n, place, data in own:
                if data is None:  # settled before: n is where the range ends
                    out.append((doc, mark, first, n))
                    continue
                known = firsts.setdefault(data, [])
                if known and (known[0][0], known[0][2]) != (doc, first):
                    out.append((doc, mark, first, first + n + window - 1))
                elif (doc, mark, first, n, place) not in known:
                    known.append((doc, mark, first, n, place))
            if len(firsts) > 1:
                places = list(firsts.values())
                for same, repeated in zip(places, compare(list(firsts), [p[0][3] for p in places], [p[0][4] for p in places])):
                    out += [(doc, mark, first + w, first + w + window) for doc, mark, first, *_ in same for w in repeated]
            if len(out) >= 20_000:
                yield _ranges(out)
                out = []
        if out:
            yield _ranges(out)

    # Copies often have ids close to each other; in this order they meet in one batch.
    dealt = texts.join(hits, "mark", "left").sortWithinPartitions("doc").mapInArrow(stretches, "block bigint, doc bigint, mark bigint, first int, n int, place int, data binary")
    in_order = dealt.repartition("block").sortWithinPartitions("block", "doc", "first")
    ranges = in_order.mapInArrow(settle, "doc bigint, mark bigint, start int, end int")
    found = ranges.groupBy("mark").agg(F.collect_list(F.struct("doc", "start", "end")).alias("found"))
    own = F.filter("found", lambda r: r["doc"] == F.col("doc"))  # two documents may chance to have one mark
    return texts.join(found, "mark", "left").select(*texts.columns, F.when(F.size(own) > 0, own).alias("ranges"))


_STRETCH = pa.schema([("block", pa.int64()), ("doc", pa.int64()), ("mark", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("place", pa.int32()), ("data", pa.binary())])


def _settled(rows: list[tuple], window: int) -> tuple[list[tuple], list[tuple]]:
    """Of equal stretches the earliest, and the ranges ``(doc, mark, start, end)`` of all others."""
    earliest: dict[tuple, tuple] = {}
    for h, doc, _, first, _, _, data in rows:
        earliest[h, data] = min((doc, first), earliest.get((h, data), (doc, first)))
    sent, settled = {}, []
    for row in rows:
        if earliest[row[0], row[6]] == (row[1], row[3]):
            sent[row[:4]] = row
        else:
            settled.append((row[1], row[2], row[3], row[3] + row[4] + window - 1))
    return list(sent.values()), settled


def _stretch_batches(sent: list[tuple], settled: list[tuple]) -> Iterator[pa.RecordBatch]:
    rows = [*sent, *((mark, doc, mark, start, end, 0, None) for doc, mark, start, end in _joined(settled))]
    for at in range(0, len(rows), 20_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 20_000]), _STRETCH.types)], schema=_STRETCH)


def _joined(rows: list[tuple]) -> list[list]:
    """Ranges ``(doc, mark, start, end)`` in order; those that touch within a text are one."""
    joined: list[list] = []
    for doc, mark, start, end in sorted(rows):
        if joined and joined[-1][:2] == [doc, mark] and start <= joined[-1][3]:
            joined[-1][3] = max(end, joined[-1][3])
        else:
            joined.append([doc, mark, start, end])
    return joined


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_joined(rows)), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["doc", "mark", "start", "end"])


def covered(ranges: pa.ListScalar, n: int) -> np.ndarray:
    """Which of ``n`` units lie in any of the ranges."""
    change = np.zeros(n + 1, np.int64)
    if ranges.is_valid:
        np.add.at(change, ranges.values.field("start").to_numpy(), 1)
        np.add.at(change, ranges.values.field("end").to_numpy(), -1)
    return np.cumsum(change[:n]) > 0


def keyed(docs: DataFrame) -> DataFrame:
    """``doc``, ``mark`` and ``text`` of ``docs``; the mark, a hash of id and text, tells rows apart."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(doc.alias("doc"), F.xxhash64(doc, "text").alias("mark"), "text")
