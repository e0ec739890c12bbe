"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case words with a boundary on each side, everything
that is no letter being a boundary, and their n-grams of one to four characters
are hashed into a fixed number of buckets.  Learning is counting: each task adds
up its texts' n-grams per language before Spark sums them.  What the tasks need
for scoring is one row of log probabilities per language, whatever the size of
the corpus; it is broadcast, and a batch is scored as the product of its sparse
n-gram counts with that matrix.

Defined results: a text without a letter, an empty one and null are ``und`` with
score 0, as is every text if there was nothing to learn from.  A null language is
not learnt; ties go to the first language in order.  A word of more than
``BLOCK`` letters is read as several.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BITS = 15
LONGEST = 4
#: Characters that are read at once; it bounds memory only.
BLOCK = 1 << 18
#: Added to every count, so that an n-gram new to a language doesn't rule it out.
SMOOTHING = 0.1
#: More values than this are no languages; each costs a matrix row in every task.
MOST_LANGUAGES = 2000

UNKNOWN = "und"
_BUCKETS = 1 << BUCKET_BITS
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per Python worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000))
    return _letters[0]


def blocks(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of whole texts, or of parts that end between words, each after a blank; and the text that each belongs to."""
    parts, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = start + BLOCK
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            parts.append(text[start:end].lower())
            numbers.append(number)
            size, start = size + len(parts[-1]), end
            if size >= BLOCK:
                yield _joined(parts, numbers)
                parts, numbers, size = [], [], 0
    if parts:
        yield _joined(parts, numbers)


def _joined(parts: list[str], numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer((" " + " ".join(parts) + " ").encode("utf-32-le"), "<u4")
    return codes, np.repeat([numbers[0], *numbers], [1, *(len(part) + 1 for part in parts)])


def ngrams(codes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and the text that each belongs to.

    Only the ends of an n-gram may be a boundary, so none reaches from one text into the next.
    """
    letter = _is_letter()[codes]
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]  # one boundary between two words
    codes, owners, letter = np.where(letter, codes, 0)[kept].astype(np.uint64), owners[kept], letter[kept]
    grams, inner = codes, letter
    buckets, texts = [], []
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = grams[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        if n > 2:
            inner = letter[1:-1] if n == 3 else inner[:-1] & letter[n - 2 : -1]
        found = inner if n != 2 else np.ones(len(grams), bool)
        mixed = (grams[found] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        texts.append(owners[n - 1 :][found])
    return np.concatenate(buckets), np.concatenate(texts)


def ngram_counts(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``(language, bucket, n)`` over all texts with a language; bucket -1 counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, texts = batch["language"].to_pylist(), batch["text"]
            by_name: dict[str, list[int]] = {}
            for row, name in enumerate(names):
                by_name.setdefault(name, []).append(row)
            for name, rows in by_name.items():
                total = sums.setdefault(name, np.zeros(_BUCKETS + 1, np.int64))
                total[-1] += len(rows)
                for codes, owners in blocks(texts[row].as_py() for row in rows):
                    total[:-1] += np.bincount(ngrams(codes, owners)[0], minlength=_BUCKETS)
        for name, total in sums.items():
            places = np.flatnonzero(total)
            buckets = np.where(places == _BUCKETS, -1, places).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(places), pa.string()), pa.array(buckets), pa.array(total[places])], ["language", "bucket", "n"])

    known = docs.select(F.col(language).alias("language"), F.coalesce(text, F.lit("")).alias("text")).where("language is not null")
    return known.mapInArrow(count, "language string, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    languages: list[str]
    #: Per language, the log probability of each bucket and, last, of the language itself.
    logs: np.ndarray

    def scores(self, texts: Iterable[str], number: int) -> np.ndarray:
        """Log probability of each text with each language."""
        sums = np.repeat(self.logs[:, -1:], number, 1).astype(np.float64)
        for codes, owners in blocks(texts):
            buckets, owners = ngrams(codes, owners)
            for language, logs in enumerate(self.logs):
                sums[language] += np.bincount(owners, logs[buckets], number)
        return sums.T


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from every text of ``docs`` that has a language."""
    counts = ngram_counts(docs, text, language).checkpoint()
    names = sorted(row.language for row in counts.select("language").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"column {language} has over {MOST_LANGUAGES} values; it should hold language codes")
    found = counts.toArrow()  # at most one row for each language and bucket
    table = np.zeros((len(names), _BUCKETS + 1))
    places = {name: row for row, name in enumerate(names)}
    table[[places[name] for name in found["language"].to_pylist()], found["bucket"].to_numpy()] = found["n"].to_numpy()
    grams, texts = table[:, :-1] + SMOOTHING, table[:, -1:]
    return Model(names, np.hstack([np.log(grams / grams.sum(1, keepdims=True)), np.log(texts / texts.sum())]).astype(np.float32))


def language_of(spark: SparkSession, text: Column, model: Model) -> Column:
    """``(language, score)`` of a text; the score is the language's probability given the text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        texts = [text.as_py() or "" for text in texts]
        readable = np.array([any(map(str.isalpha, text)) for text in texts], bool) & bool(model.languages)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        if readable.any():
            logs = model.scores(texts, len(texts))
            best = logs.argmax(1)
            score = np.where(readable, 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1), 0)
        names = [model.languages[language] if known else UNKNOWN for language, known in zip(best, readable)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())], ["language", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that a checksum of their id doesn't hold out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = language_of(spark, F.col("text"), fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
