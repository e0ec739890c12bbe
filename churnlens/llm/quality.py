"""Quality rules: documents whose statistics lie far from those of their language and source.

Each text gets four statistics: mean word length, and the shares of symbols, of
repeated lines and of words in repeated passages.  Per language and source, the
minimum covariance determinant describes the usual ones: concentration steps
keep the half of the documents nearest to the mean, by Mahalanobis distance, and
estimate anew, which lowers the determinant until it settles.  Documents beyond
:data:`FARTHEST` of that estimate are rejected, whatever share of a source they are
below one half.

Only column functions are used.  Texts are read once and never shuffled; the
steps work on the statistics, and sums per group are formed before any exchange.

Defined results: a null text has no words and fails the length rule; null
languages and sources are groups of their own; a group of one document, or of
equal ones, keeps it, as :data:`TOLERANCE` stands in for missing spread.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text_sql import let, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Differences that say nothing about quality, added to each statistic's spread as a standard deviation.
TOLERANCE = {"word_length": 0.08, "symbols": 0.01, "repeated_lines": 0.15, "repeated_words": 0.1}
#: Mahalanobis distance, in standard deviations, beyond which a document is rejected.
FARTHEST = 6.0
#: What the covariance of the nearest half is short of that of all, for four normal statistics.
HALF_TO_ALL = 2.1

GROUP = ["lang", "source"]
_STATS = list(TOLERANCE)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules are about."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("words", words(F.col("text"))).withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != ""))
    w = F.col("words")
    hashes = F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))

    def repeated(windows: Column) -> Column:
        """Words in three-word windows that occur twice: equal ones are neighbours once sorted."""
        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(in_order, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return counted.withColumn("n_words", F.size(w).cast("long")).withColumn(
        "word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long")
    ).withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")).withColumn(
        "n_lines", F.size("lines").cast("long")
    ).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumn(
        "n_repeat_words", let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h))).cast("long")
    ).drop("words", "lines")


def _cell(i: int, j: int) -> str:
    return f"c{max(i, j)}{min(i, j)}"


def estimates(near: DataFrame) -> DataFrame:
    """Per group: the mean ``m``, Cholesky factor ``l`` of the covariance, and its log determinant."""
    n = len(_STATS)
    sums = [F.avg(s).alias(f"m{i}") for i, s in enumerate(_STATS)]
    sums += [F.covar_pop(_STATS[i], _STATS[j]).alias(_cell(i, j)) for i in range(n) for j in range(i + 1)]
    out = near.groupBy(*GROUP).agg(*sums)
    for i in range(n):
        for j in range(i + 1):
            value = HALF_TO_ALL * F.col(_cell(i, j)) + (F.lit(TOLERANCE[_STATS[i]] ** 2) if i == j else 0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.select(*GROUP, *(f"m{i}" for i in range(n)), *(f"l{i}{j}" for i in range(n) for j in range(i + 1)), sum(2 * F.log(f"l{i}{i}") for i in range(n)).alias("log_det"))


def with_distance(rows: DataFrame, group: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, squared, to their group's estimate; null without one."""
    named = group.withColumnsRenamed({g: f"of_{g}" for g in GROUP})
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in GROUP))
    out = rows.join(named, same, "left")
    for i, s in enumerate(_STATS):
        value = F.col(s) - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", value / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(_STATS))).alias("distance"))


def nearest_half(rows: DataFrame) -> DataFrame:
    half = rows.groupBy(*GROUP).agg(F.percentile_approx("distance", 0.5, 10_000).alias("half")).withColumnsRenamed({g: f"of_{g}" for g in GROUP})
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in GROUP))
    return rows.join(half, same).where("distance <= half").select(*rows.columns)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant of each group, from a start at the medians."""
    medians = rows.groupBy(*GROUP).agg(*(F.percentile_approx(s, 0.5, 10_000).alias(f"m{i}") for i, s in enumerate(_STATS)))
    n = len(_STATS)
    group = medians.select("*", *(F.lit(TOLERANCE[_STATS[i]] if i == j else 0.0).alias(f"l{i}{j}") for i in range(n) for j in range(i + 1)), F.lit(float("inf")).alias("log_det"))
    while True:
        after = estimates(nearest_half(with_distance(rows, group))).checkpoint()
        before = group.select(*(F.col(g).alias(f"of_{g}") for g in GROUP), F.col("log_det").alias("log_det_before"))
        same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in GROUP))
        # Medians come from sketches, so the last steps may waver by less than this.
        if after.join(before, same).where("log_det < log_det_before - 0.01").isEmpty():
            return group
        group = after


def judge(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang``, ``source``, the counts, ``base_failed``, ``distance`` and ``kept``."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    counted = text_counts(docs.select("doc_id", *GROUP, "text")).select(
        "doc_id", *GROUP, *counts,
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        F.log(chars / n_words).alias("word_length"),
        (F.col("n_symbols") / chars).alias("symbols"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
        (F.col("n_repeat_words") / n_words).alias("repeated_words"),
    ).checkpoint()
    judged = with_distance(counted, robust_estimates(counted.where("not base_failed")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST**2)
    return judged.select("doc_id", *GROUP, *counts, "base_failed", "distance", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(*GROUP)
