"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a change needs no recount: an insert adds a document's
tokens, a delete takes them away, and a revised count does both.  A batch of
changes is summed per key and committed as one folder under its batch id.
Committing a batch again replaces that folder, so a job that died or ran twice
leaves each change counted once.

Defined results: a null source or language is a key of its own; a null text has
no tokens but counts as a document; keys whose documents are all gone drop out.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.bpe import SPLIT_PATTERN, ranks_file, read_ranks
from churnlens.plans.output import job_root, write_table

KEY = ["source", "lang", "tokenizer"]

_encoders: dict = {}


def token_count(text: Column, ranks_path: str) -> Column:
    """Number of tokens of a text; 0 for null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        import tiktoken

        if ranks_path not in _encoders:
            _encoders[ranks_path] = tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        encode = _encoders[ranks_path].encode_ordinary
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return count(text)


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``: the key columns and ``tokens``."""
    return counts.select(*KEY, F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take the documents of ``counts`` away again."""
    return counts.select(*KEY, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).cast("long").alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace documents' old counts, or old keys, by new ones."""
    return deletes(before).unionByName(inserts(after))


def commit(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add a batch of changes to the rollup in folder ``rollup``, once however often it is committed."""
    write_table(changes.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")), f"{rollup}/batch={batch}")


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens per key over all committed batches."""
    summed = spark.read.parquet(rollup).groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where(F.col("documents") != 0)


def corpus_token_counts(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Load every document's count as the first batch of this input's rollup, and return the totals.

    The vocabulary file's name is the tokenizer's version.
    """
    ranks_path = ranks_path or ranks_file()
    tokenizer = os.path.basename(ranks_path).rpartition(".")[0]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), token_count(F.col("text"), ranks_path).alias("tokens"))
    rollup = job_root(spark, data_dir, "token_counts")
    commit(inserts(counts), rollup, "load")
    return totals(spark, rollup)
