"""Benchmark passages in training texts, found through a positional inverted index.

Each passage is looked up by its rarest terms.  The index lists where the
corpus has these terms; lists are intersected after each position is reduced by
the term's place in the passage, so what remains are starts at which the
rarest terms all stand right.  Only there is the passage compared in full.

With ``slop``, terms may stand that many words away from their place, and a
match is a stretch that holds all of the passage's words.

Only column functions are used.  Common words never enter the index, because no
passage asks for them unless it has nothing else.  Lists are joined by term,
counted per document and start, and brought back to the texts once.

Defined results: ASCII letters are lower-cased; words are runs of letters, digits
and non-ASCII characters; null and empty texts match nothing; an item shorter
than a passage is one passage; repeated items count once by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.text_sql import NO_LETTER_OR_DIGIT, ascii_lower, let, words

PASSAGE_WORDS = 10
#: Terms by which a passage is looked up.
RAREST = 2
#: Up to this many terms the join with them is a broadcast of a few megabytes; beyond, Spark chooses.
BROADCAST_TERMS = 100_000


def normal_words(text: Column) -> Column:
    return words(ascii_lower(text), NO_LETTER_OR_DIGIT)


def passages(items: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """``(passage, items)``: the distinct runs of ``length`` words, and the ids of the items that have them."""
    own = items.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return own.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("passage")).groupBy("passage").agg(F.collect_set("item").alias("items"))


def _with_terms(postings: DataFrame, terms: DataFrame, how: str = "inner") -> DataFrame:
    small = terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS
    return postings.join(F.broadcast(terms) if small else terms, "term", how)


def rarest_terms(corpus: DataFrame, wanted: DataFrame, count: int = RAREST) -> DataFrame:
    """``(term, place, passage_id, needed)``: where each passage has its rarest terms in the corpus."""
    places = wanted.select("passage_id", F.posexplode("passage").alias("place", "term"))
    tokens = corpus.select(F.explode("w").alias("term"))
    counts = _with_terms(tokens, places.select("term").distinct()).groupBy("term").count()
    ranked = places.join(counts, "term", "left").groupBy("passage_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "term", "place"))), 1, count).alias("rare")
    )
    # A passage with a word that the corpus lacks has no exact match, and its empty list ends the search at once.
    return ranked.select("passage_id", F.size("rare").alias("needed"), F.explode("rare").alias("t")).select("t.term", "t.place", "passage_id", "needed")


def find_passages(docs: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words`` and ``matches``, each the words' places and the items.

    ``wanted`` is the result of :func:`passages`.
    """
    wanted = wanted.withColumn("passage_id", F.xxhash64("passage")).checkpoint()
    corpus = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), normal_words(F.col("text")).alias("w"))
    terms = rarest_terms(corpus, wanted).checkpoint()
    postings = corpus.select("doc_id", "version", F.posexplode("w").alias("at", "term"))
    start = F.col("at") - F.col("place")
    # The rarest list gives starts; others confirm each start within the slop.
    starts = _with_terms(postings, terms).select("doc_id", "version", "passage_id", "needed", "place", F.explode(F.sequence(start - slop, start + slop)).alias("start"))
    met = starts.groupBy("doc_id", "version", "passage_id", "start").agg(F.collect_set("place").alias("places"), F.first("needed").alias("needed")).where("size(places) = needed and start >= 0")
    candidates = met.join(wanted, "passage_id").groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "passage", "items")).alias("candidates"))

    texts = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version"), "text")
    named = candidates.withColumnsRenamed({"doc_id": "of_doc", "version": "of_version"})
    both = texts.join(named, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version")), "left").withColumn("w", normal_words(F.col("text")))
    w = F.col("w")
    first, length = lambda c: F.greatest(c["start"] - slop, F.lit(0)), lambda c: F.size(c["passage"])
    holds = (lambda c: F.slice(w, c["start"] + 1, length(c)) == c["passage"]) if not slop else (lambda c: F.size(F.array_except(c["passage"], F.slice(w, first(c) + 1, length(c) + 2 * slop))) == 0)
    places = lambda c: F.sequence(first(c), F.least(c["start"] + length(c) + slop, F.size(w)) - 1)
    matches = F.transform(F.filter("candidates", holds), lambda c: F.struct(places(c).alias("places"), c["items"].alias("items")))
    return both.select("doc_id", "version", "text", F.size(w).cast("long").alias("n_words"), F.coalesce(matches, F.array().cast("array<struct<places:array<int>,items:array<string>>>")).alias("matches"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in benchmark passages, and the items these are from."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_passages(docs, passages(items))
    hit = F.array_distinct(F.flatten("matches.places"))
    ids = F.array_sort(F.array_distinct(F.flatten("matches.items")))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), ids.alias("ids")).select(
        "doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
