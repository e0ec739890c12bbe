"""Language identification, against a plain naive Bayes and on held-out texts.  All texts are invented for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "été"], "bb": ["ka", "lu", "sch", "ung"], "cc": ["lo", "ñas", "mi", "que"]}


def sentence(rng: random.Random, name: str, words: int) -> str:
    return rng.choice([", ", " ", "\n1"]).join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, name, 1 + i % 40), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(300, None, "aa"), (301, "", "bb"), (302, "12 ...", "cc"), (303, "ka", None), (None, "ka lo", "aa")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("language", F.lit(1)).repartition(3)


def bucket(gram: str) -> int:
    value = 0
    for character in gram:
        value = value * 0x100000001B3 + (ord(character) if character != " " else 0)
    return ((value + len(gram)) * 0x9E3779B97F4A7C15 % 2**64) >> (64 - languages.BUCKET_BITS)


def grams(text: str) -> Counter:
    """Buckets of the n-grams, word by word."""
    found = Counter()
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        word = f" {word} "
        found.update(bucket(word[i : i + n]) for n in range(1, 5) for i in range(len(word) - n + 1) if word[i : i + n] != " ")
    return found


def test_all_ngrams_are_counted_once(spark, labelled, monkeypatch):
    monkeypatch.setattr(languages, "BLOCK", 50)
    texts = [row.text or "" for row in labelled.collect()]
    made = np.zeros(len(texts), np.int64)
    for codes, owners in languages.blocks(texts):
        made += np.bincount(languages.ngrams(codes, owners)[1], minlength=len(texts))
    assert made.tolist() == [sum(grams(text).values()) for text in texts]


def test_scores_equal_those_of_plain_naive_bayes(spark, labelled):
    rows = labelled.collect()
    counts = {name: sum((grams(r.text) for r in rows if r.lang == name), Counter()) for name in SYLLABLES}
    texts = Counter(r.lang for r in rows if r.lang)
    found = labelled.withColumn("found", languages.language_of(spark, F.col("text"), languages.fit(labelled)))
    for r in found.collect():
        if not re.search(r"[^\W\d_]", r.text or ""):
            assert tuple(r.found) == ("und", 0)
            continue
        total = lambda name: sum(counts[name].values()) + languages.SMOOTHING * 2**languages.BUCKET_BITS
        log = {name: math.log(texts[name] / sum(texts.values())) + sum(k * math.log((counts[name][g] + languages.SMOOTHING) / total(name)) for g, k in grams(r.text).items()) for name in SYLLABLES}
        best = max(log, key=log.get)
        assert r.found.language == best
        assert math.isclose(r.found.score, 1 / sum(math.exp(v - log[best]) for v in log.values()), abs_tol=1e-3)


def test_held_out_texts_are_recognised(spark, labelled):
    model = languages.fit(labelled.where("doc_id % 3 != 0"))
    new = labelled.where("doc_id % 3 = 0 and doc_id < 300 and doc_id % 40 > 5").withColumn("found", languages.language_of(spark, F.col("text"), model)).collect()
    assert sum(r.found.language == r.lang for r in new) > 0.98 * len(new)


def test_nothing_to_learn_from(spark, labelled):
    model = languages.fit(labelled.where("lang is null"))
    assert {tuple(r[0]) for r in labelled.select(languages.language_of(spark, F.col("text"), model)).collect()} == {("und", 0.0)}
    assert labelled.limit(0).select(languages.language_of(spark, F.col("text"), languages.fit(labelled))).collect() == []
