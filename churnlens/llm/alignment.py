"""Alignment of two tokenizers: which tokens of one stand for which of the other, in every text.

Both tokenizations cut the same bytes, so a text falls into the smallest groups
of tokens that begin and end at the same bytes.  Most groups pair one token with
one, and then the end arrays of both sides are equal at the present difference of
indices, their diagonal.  Such a stretch is jumped over: slices that double in
length are compared as a whole, then halved at the first mismatch.  A group that
isn't one to one is walked token by token, and moves the diagonal.

The last tokens of a group end together, which links them.  Of two linked tokens
the shorter is the end of the longer, so there are never more different pairs
than the tokens of both vocabularies have bytes, however large the corpus.  That
bounds the table of pair counts, which is broadcast.

Defined results: null and empty texts have no tokens, and neither has a text that
one of the tokenizers changes (other white space, for instance), as its tokens
lie at other bytes.  Texts are tokenized after one space.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from churnlens.llm.bpe import SPLIT_PATTERN
from churnlens.plans.output import job_root, write_table

#: Tokens whose links are worked on together, unless one text has more; it bounds memory only.
TOKENS_AT_ONCE = 1 << 20


class ByteLevel:
    """A byte-level BPE vocabulary in the format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Printable bytes are written as they are, the others as the characters from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(others)}
        special = {token["id"] for token in content["added_tokens"]}
        ids = {bytes(map(byte_of.__getitem__, token)): number for token, number in content["model"]["vocab"].items() if number not in special}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            self.tokens[number] = token
        merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in content["model"]["merges"]]
        if [content["model"]["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
            raise ValueError(f"{path} doesn't number its tokens in the order of their merges")
        self.library = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.library.encode_ordinary(" " + text)


class Pieces:
    """A ``sentencepiece`` vocabulary, which puts the space before a text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


_vocabularies: dict[str, tuple[ByteLevel | Pieces, np.ndarray]] = {}


def vocabulary(path: str) -> tuple[ByteLevel | Pieces, np.ndarray]:
    """The vocabulary in a file and its tokens' lengths in bytes, read once per Python worker."""
    if path not in _vocabularies:
        known = (ByteLevel if path.endswith(".json") else Pieces)(path)
        _vocabularies[path] = known, np.fromiter(map(len, known.tokens), np.int64)
    return _vocabularies[path]


def inner_tokens(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """From the tokens' ends on both sides, the tokens at whose end no group ends."""
    whole_a, whole_b = a.tobytes(), b.tobytes()
    a, b = memoryview(a), memoryview(b)
    inner_a, inner_b = [], []
    at, shift, end = 0, 0, 8 * len(a)
    while True:
        step = 8
        while at < end and whole_a[at : at + step] == whole_b[at + shift : at + shift + step]:
            at += step
            step *= 2
        if at >= end:
            return inner_a, inner_b
        while step > 8:
            step //= 2
            if whole_a[at : at + step] == whole_b[at + shift : at + shift + step]:
                at += step
        i, j = at // 8, (at + shift) // 8
        here, there = a[i], b[j]
        while here != there:
            if here < there:
                inner_a.append(i)
                i += 1
                here = a[i]
            else:
                inner_b.append(j)
                j += 1
                there = b[j]
        at, shift = 8 * (i + 1), 8 * (j - i)


def reading_order(a: np.ndarray, b: np.ndarray, inner: tuple[list[int], list[int]]) -> np.ndarray:
    """Both sides' ids group by group, those of the second side as ``-1 - id``."""
    own, ends = (a, ~b), []
    for ids, within in zip(own, inner):
        last = np.ones(len(ids), bool)
        last[within] = False
        ends.append(np.flatnonzero(last) + 1)
    merged = np.empty(len(a) + len(b), np.int32)
    # A token moves behind all groups' tokens of the other side that come before it.
    before = [np.concatenate([[0], ends[1][:-1]]), ends[0]]
    for ids, end, others in zip(own, ends, before):
        merged[np.arange(len(ids)) + np.repeat(others, np.diff(end, prepend=0))] = ids
    return merged


def align(docs: DataFrame, a_path: str, b_path: str, text: str = "text", to: str = "alignment") -> DataFrame:
    """``docs`` with column ``to``: for every group the ids by the first tokenizer, then those by the second as ``-1 - id``.

    So a group ends with each negative number that no other follows.  The numbers
    are 32-bit, little-endian and compressed by zstd, as they would otherwise take
    four times the texts' memory; ``groups_text`` writes them out.
    The paths must be readable on every executor.  A column named ``to`` is replaced.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [vocabulary(path) for path in (a_path, b_path)]
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress(_aligned(value.as_py() or "", sides).tobytes()) for value in batch.column(len(batch.columns) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], names)

    kept = [field for field in docs.schema.fields if field.name != to]
    names = [field.name for field in kept] + [to]
    return docs.select(*(docs[name] for name in names[:-1]), docs[text].alias("_")).mapInArrow(aligned, StructType([*kept, StructField(to, BinaryType())]))


def _aligned(text: str, sides: list[tuple[ByteLevel | Pieces, np.ndarray]]) -> np.ndarray:
    ids = [known.encode(text) for known, _ in sides] if text else [[], []]
    if not text or any(b"".join(map(known.tokens.__getitem__, own)) != b" " + text.encode() for (known, _), own in zip(sides, ids)):
        return np.zeros(0, np.int32)
    ids = [np.array(own, np.int32) for own in ids]
    return reading_order(*ids, inner_tokens(*(np.cumsum(lengths[own]) for (_, lengths), own in zip(sides, ids))))


def _parts(alignments: pa.BinaryArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of a bounded number of rows at a time, and where each row's begin and end."""
    unpacker, tokens, size = zstandard.ZstdDecompressor(), [], 0
    for number, packed in enumerate(alignments, 1):
        tokens.append(np.frombuffer(unpacker.decompress(packed.as_buffer()), "<i4"))
        size += len(tokens[-1])
        if size >= TOKENS_AT_ONCE or number == len(alignments):
            yield np.concatenate(tokens), np.cumsum([0, *map(len, tokens)])
            tokens, size = [], 0


def _links(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids, packed into one number each, and whether a group ends with each token."""
    second = tokens < 0
    ends = second.copy()
    ends[:-1] &= ~second[1:]
    last = np.flatnonzero(~second[:-1] & second[1:])
    return tokens[last].astype(np.int64) << 32 | ~tokens[ends], ends


def link_counts(aligned: DataFrame, alignment: str = "alignment") -> DataFrame:
    """``(a_id, b_id, n, best)``: how often two ids are linked, and whether no other ``a_id`` is linked more often to this ``b_id``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _parts(batch["alignment"]):
                pairs, n = np.unique(_links(tokens)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a_id", "b_id", "n"])

    counts = aligned.select(F.col(alignment).alias("alignment")).mapInArrow(count, "a_id bigint, b_id bigint, n bigint")
    counts = counts.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b_id")))


def link_totals(spark: SparkSession, alignment: Column, counts: DataFrame) -> Column:
    """``(first, second, links, best, count_sum)`` of a text.

    These are the tokens of each side, the links, those of them that are their
    ``b_id``'s most frequent, and the sum of the links' counts.
    """
    table = counts.select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("pair"), "n", "best").sort("pair").toArrow()
    shared = spark.sparkContext.broadcast([table[name].to_numpy() for name in ("pair", "n", "best")])

    names = ["first", "second", "links", "best", "count_sum"]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def totals(alignments: pa.Array) -> pa.Array:
        known, n, best = shared.value
        running = lambda values, starts: np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts]
        sums = [np.zeros((len(names), 0), np.int64)]
        for tokens, starts in _parts(alignments):
            pairs, ends = _links(tokens)
            places, links = np.searchsorted(known, pairs), running(ends, starts)
            sums.append(np.diff([running(tokens >= 0, starts), running(tokens < 0, starts), links, running(best[places], links), running(n[places], links)]))
        return pa.StructArray.from_arrays([pa.array(column) for column in np.hstack(sums)], names)

    return totals(alignment)


def groups_text(alignment: Column, a_path: str, b_path: str, digest: bool = False) -> Column:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 digest of that in hex, which is far shorter; empty without tokens."""

    @F.arrow_udf("string")
    def write(alignments: pa.Array) -> pa.Array:
        # Every id with each sign that may follow it, so that a text is one join over a list.
        sizes = [len(vocabulary(path)[0].tokens) for path in (a_path, b_path)]
        signed = [f"{number}{sign}" for size, signs in zip(sizes, (",|", ",;")) for sign in signs for number in range(size)]
        texts = []
        for tokens, starts in _parts(alignments):
            second = tokens < 0
            turns = np.append(second[1:] != second[:-1], True)
            codes = np.where(second, 2 * sizes[0] + ~tokens + turns * sizes[1], tokens + turns * sizes[0]).tolist()
            for i, j in zip(starts, starts[1:]):
                text = "".join(map(signed.__getitem__, codes[i:j]))[:-1]
                texts.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        return pa.array(texts, pa.string())

    return write(alignment)


def alignment_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per document, how two common vocabularies align: tokens, groups, links, and how usual these links are in the corpus.

    ``folder`` holds the vocabulary files; by default it is the one that TOKENIZER_DIR names.
    """
    a_path, b_path = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    path = f"{job_root(spark, data_dir, 'alignment')}/{uuid.uuid4().hex}"
    write_table(align(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), a_path, b_path).drop("text"), path)
    aligned = spark.read.parquet(path)
    alignment = F.col("alignment")
    found = aligned.select("doc_id", "alignment", link_totals(spark, alignment, link_counts(aligned)).alias("links"), groups_text(alignment, a_path, b_path, digest=True).alias("groups"))
    return found.select(
        "doc_id",
        F.col("links.first").alias("n_a"),
        F.col("links.second").alias("n_b"),
        F.col("links.links").alias("n_groups"),
        F.col("links.links").alias("n_links"),
        F.col("links.best").alias("n_best"),
        F.col("links.count_sum").alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
