"""The corpus pipeline: from raw documents to a clean, deduplicated and tokenizable training corpus.

Each stage takes the documents that the one before it kept, as written to
storage, and returns those it keeps with the columns of ``documents``.  The last
one returns what a loader needs: ids, and how many.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, quality, repeated_words, simhash
from churnlens.plans.output import job_root, write_table


def _key(docs: DataFrame) -> list[Column]:
    """What tells documents apart: ids may be missing or used again."""
    return [docs["doc_id"].alias("id"), F.coalesce(F.xxhash64(docs["text"]), F.lit(0)).alias("version")]


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with id and version together as ``doc_id``."""
    return docs.withColumn("doc_id", F.struct(*_key(docs)))


def _by_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` as column ``row``, with ``id`` and ``version``, joined to ``found``, which begins with these two; null ids are equal.

    Packed like this, columns of ``docs`` may have any names.
    """
    rows, found = docs.select(F.struct("*").alias("row"), *_key(docs)), found.toDF("found_id", "found_version", *found.columns[2:])
    return rows.join(found, rows["id"].eqNullSafe(found["found_id"]) & (rows["version"] == found["found_version"]), how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no rule rejects.

    A null or empty text has no words and is rejected; a text of any length is read
    whole; repeated rows share their verdict; no documents give none.
    """
    return _by_document(docs, quality.judge(_with_keys(docs)).where("not kept").select("doc_id.*"), "left_anti").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, once if its row is repeated.

    Documents without an id are the first.  Null and empty texts are one group; no documents give none.
    """
    firsts = simhash.near_duplicates(_with_keys(docs), shingle=3, bits=2).select("component_id.*").distinct()
    return _by_document(docs, firsts, "left_semi").dropDuplicates(["id", "version"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that occur earlier; what is left keeps its line breaks and indentation.

    A text with no such passage stays as it is, also if null or empty; one without a
    rest goes.  ``n_chars`` is counted anew where there is such a column.
    """
    found = repeated_words.repeated_words(docs).where("ranges is not null").select("doc_id", "version", "ranges").distinct()
    both = _by_document(docs, found, "left")
    rest = F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(repeated_words.cut_out(F.col("row.text"), F.col("ranges")))
    cut = both.select("row", "ranges", rest.alias("rest")).where("ranges is null or rest != ''")
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return cut.select(*(new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark.

    Null and empty texts hold none and stay, as does everything if there is no benchmark text.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs, decontamination.passages(items))
    return _by_document(docs, found.where(F.size("matches") > 0).select("doc_id", "version"), "left_anti").select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids; a null or empty text has none."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.ranks_file()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{job_root(spark, sf_dir, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
