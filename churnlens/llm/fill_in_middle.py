"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing between two parts.

A text is cut at two units, where a unit is a run of ASCII letters or any other
single character, so no word and no character is torn.  The units are found
eight bytes at a time: a whole batch of UTF-8 is read as 64-bit words, a few
additions and shifts mark the last byte of every unit in all eight bytes at
once, and the bits set per word are added up.  The n-th unit's end then lies in
the word that a binary search over these sums names, at a place that the word's
own running sums tell.

Defined results: a null text counts as an empty one, which stays plain; a null
key draws its numbers as the empty string does; equal rows have equal results.
A text that already holds a mark stays plain, so every output can be undone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: The same byte in all eight places of a word.
_EACH = 0x0101010101010101
_HIGH = np.uint64(0x80 * _EACH)
_BYTE = np.uint64(8)


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Per 64-bit word of UTF-8, the high bits of the bytes that end a unit, as far as the text itself goes on."""
    folded = data | np.uint64(0x20 * _EACH)
    low = folded & ~_HIGH
    letters = (low + np.uint64((0x80 - ord("a")) * _EACH)) & ~(low + np.uint64((0x7F - ord("z")) * _EACH)) & ~folded & _HIGH
    inside = data & ~(data << np.uint64(1)) & _HIGH  # 10xxxxxx: within a character
    return _HIGH & ~_following(inside) & ~(letters & _following(letters))


def _following(marks: np.ndarray) -> np.ndarray:
    """Every byte's mark replaced by that of the byte after it."""
    after = marks >> _BYTE
    after[:-1] |= marks[1:] << np.uint64(56)
    return after


class Units:
    """The units of texts that lie one after another in ``data``; ``starts`` has the end of the last one, too."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        self.marks = unit_ends(words)
        filled = starts[1:] > starts[:-1]
        self.marks.view(np.uint8)[starts[1:][filled] - 1] = 0x80  # a text's end ends its last unit
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])
        self.starts, self.first = starts[:-1], self.rank(starts[:-1])
        self.counts = self.rank(starts[1:]) - self.first

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte."""
        word, bits = places >> 3, (places & 7).astype(np.uint64) * _BYTE
        return self.before[word] + np.bitwise_count(self.marks[word] & ((np.uint64(1) << bits) - np.uint64(1)))

    def select(self, units: np.ndarray) -> np.ndarray:
        """For each text, the byte after so many of its units."""
        wanted = self.first + units
        word = np.maximum(np.searchsorted(self.before, wanted) - 1, 0)
        sums = (self.marks[word] >> np.uint64(7)) * np.uint64(_EACH)  # byte by byte, the marks up to it
        reached = ((sums | _HIGH) - (wanted - self.before[word]).astype(np.uint64) * np.uint64(_EACH)) & _HIGH
        return np.where(units == 0, self.starts, 8 * word + 9 - np.bitwise_count(reached))


def cut(text: Column, first: Column, second: Column) -> Column:
    """``(units, prefix, middle, suffix)`` of a text cut after two numbers of units, each taken modulo the units and one."""

    @F.arrow_udf("units bigint, prefix string, middle string, suffix string")
    def parts(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_binary())
        _, starts, data = texts.buffers()
        starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        begin = int(starts[0]) if len(texts) else 0
        data = memoryview(data or b"")[begin : int(starts[-1]) if len(texts) else 0]
        units = Units(np.frombuffer(data, np.uint8), starts - begin)
        a, b = (numbers.to_numpy(zero_copy_only=False) % (units.counts + 1) for numbers in (a, b))
        places = [units.starts, units.select(np.minimum(a, b)), units.select(np.maximum(a, b)), starts[1:] - begin]
        places = [place.tolist() for place in places]
        columns = [pa.array([bytes(data[i:j]) for i, j in zip(*ends)], pa.binary()).cast(pa.string()) for ends in zip(places, places[1:])]
        return pa.StructArray.from_arrays([pa.array(units.counts, pa.int64()), *columns], ["units", "prefix", "middle", "suffix"])

    return parts(text, first, second)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", to: str = "fim", seed: int = 1, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with column ``to``: ``(units, form, prefix, middle, suffix, output)``.

    Of a hundred texts, ``moved`` are rearranged, and of a hundred of these
    ``suffix_first`` begin with the suffix (form ``spm``, else ``psm``).  The parts of a
    plain text are null.  A column named ``to`` is replaced.
    """
    first, second, third, fourth = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (whole == "") | marked | (third % 100 >= moved)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    made = docs.withColumn(to, F.struct(cut(F.col(text), first, second).alias("cut"), form.alias("form"), whole.alias("whole")))
    part = lambda name: F.col(f"{to}.cut.{name}")
    psm = F.concat(F.lit(PREFIX), part("prefix"), F.lit(SUFFIX), part("suffix"), F.lit(MIDDLE), part("middle"))
    spm = F.concat(F.lit(SUFFIX), part("suffix"), F.lit(PREFIX), part("prefix"), F.lit(MIDDLE), part("middle"))
    form = F.col(f"{to}.form")
    output = F.when(form == "plain", F.col(f"{to}.whole")).when(form == "spm", spm).otherwise(psm)
    parts = [F.when(form != "plain", part(name)).alias(name) for name in ("prefix", "middle", "suffix")]
    return made.withColumn(to, F.struct(part("units").alias("units"), form.alias("form"), *parts, output.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    after = lambda mark: F.substring_index(head, mark, -1)
    between = lambda left, right: F.substring_index(F.substring_index(head, right, 1), left, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, after(SUFFIX))
    spm = F.concat(after(PREFIX), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and part lengths, with digests of its output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id",
        F.col("fim.units").alias("n"),
        "fim.form",
        F.length("fim.prefix").cast("long").alias("prefix_chars"),
        F.length("fim.middle").cast("long").alias("middle_chars"),
        digest(F.col("fim.output")).alias("output_sha256"),
        digest(restore(F.col("fim.output"), F.col("fim.form"))).alias("restored_sha256"),
    )
