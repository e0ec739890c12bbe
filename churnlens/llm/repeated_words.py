"""Removal of word passages that occur earlier in the corpus.

Blocks of a fixed number of words anchor the search: each window of words answers
to one block inside it, and windows whose blocks occur again are compared exactly;
neighbouring repeats join to the longest one (see :mod:`churnlens.llm.repeats`).

Defined results: words stand between ASCII white space and are compared as they
are; a null text has none; a text shorter than a window keeps all its words;
every occurrence of a passage but the first goes, also within one document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.repeats import Compare, covered, keyed, repeated_ranges, word_places, word_values

WINDOW_WORDS = 20
BLOCK_WORDS = 6


def _cut(text: bytes) -> Callable[[int, int], bytes]:
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def _comparer(window: int) -> Compare:
    def compare(stretches: list[bytes], counts: list[int], places: list[int]) -> list[list[int]]:
        seen, out = set(), []
        for data, n in zip(stretches, counts):
            words = data.split(b" ")
            own = [b" ".join(words[i : i + window]) for i in range(n)]
            out.append([i for i, passage in enumerate(own) if passage in seen])
            seen.update(own)
        return out

    return compare


def repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, block: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``version`` (a hash of the text), ``text``, and the ``ranges`` of its words to remove, null if there are none."""
    found = repeated_ranges(keyed(docs), word_values, _cut, window, block, _comparer(window))
    doc_id = F.when(F.col("doc") != -(2**63), F.col("doc")).alias("doc_id")
    return found.select(doc_id, F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), "text", "ranges")


def cut_out(text: Column, ranges: Column) -> Column:
    """``text`` without the words in ``ranges``, everything else as it stood.

    Of the white space before and after a removed passage, that with more line breaks
    stays.  A text that loses all its words is empty.
    """

    @F.arrow_udf("string")
    def rest(values: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(values, found):
            data = (text.as_py() or "").encode()
            starts, ends = word_places(data)
            gone = covered(own, len(starts))
            first, last = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).T.tolist()
            parts, at = [], 0
            for i, j in zip(first, last):  # words i to j - 1 go
                before = data[ends[i - 1] if i else 0 : starts[i]]
                after = data[ends[j - 1] : starts[j] if j < len(starts) else None]
                parts += [data[at : ends[i - 1]] if i else b"", before if not i else after if j == len(starts) else max(before, after, key=lambda gap: gap.count(b"\n"))]
                at = starts[j] if j < len(starts) else len(data)
            out.append(b"".join([*parts, data[at:]]).decode() if not gone.all() else "")
        return pa.array(out, pa.string())

    return rest(text, ranges)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, block: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``version``, ``text`` and ``kept``, a struct of the kept words joined by spaces and two counts."""

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def kept(values: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(values, found):
            words = (text.as_py() or "").encode().split()
            gone = covered(own, len(words)) if own.is_valid else np.zeros(0, bool)
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        names = ("text", "n_words", "n_removed")
        return pa.StructArray.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], names)

    return repeated_words(docs, window, block).select("doc_id", "version", "text", kept("text", "ranges").alias("kept"))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many were removed, and a digest of the rest."""
    found = remove_repeated_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
