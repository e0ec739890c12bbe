"""Aligned tokens, against the libraries' own ids and a comparison of all ends.  All texts are invented for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import alignment

ODD = ["<|endoftext|> <s>", "a▁b", " two  spaces ", "é ﬁ Ⅷ", "\x00\x01", "　", "日本語テキスト", "tab\t\n\r\n", "x" * 3000, "\x1c \x85   ᠎"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(paths):
    """Ids and groups of a text, from the libraries and sets of ends."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    token_bytes = [alignment.vocabulary(path)[0].tokens for path in paths]

    def groups(text: str) -> list[tuple]:
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if not text or any(b"".join(known[i] for i in own) != b" " + text.encode() for known, own in zip(token_bytes, ids)):
            return []
        ends = [list(accumulate(len(known[i]) for i in own)) for known, own in zip(token_bytes, ids)]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [tuple([i for i, end in zip(own, own_ends) if low < end <= high] for own, own_ends in zip(ids, ends)) for low, high in zip(cuts, cuts[1:])]

    return groups


def test_groups_and_counts(spark, docs, paths, expected):
    docs = docs.select("doc_id", "text", F.lit(0).alias("alignment")).union(spark.createDataFrame([(100 + i, text, 0) for i, text in enumerate(ODD)], "doc_id bigint, text string, alignment int"))
    aligned = alignment.align(docs, *paths).checkpoint()
    column = F.col("alignment")
    rows = aligned.select("text", column, alignment.groups_text(column, *paths).alias("groups"), alignment.groups_text(column, *paths, digest=True).alias("digest"), alignment.link_totals(spark, column, alignment.link_counts(aligned)).alias("totals")).collect()
    known = [expected(row.text or "") if len(row.text or "") < 50_000 else None for row in rows]
    for row, groups in zip(rows, known):
        assert row.digest == (row.groups and hashlib.sha256(row.groups.encode()).hexdigest())
        if groups is not None:
            assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    links = [[(left.split(",")[-1], right.split(",")[-1]) for left, right in (group.split("|") for group in row.groups.split(";"))] if row.groups else [] for row in rows]
    counts = Counter(link for own in links for link in own)
    highest = Counter()
    for (_, right), n in counts.items():
        highest[right] = max(highest[right], n)
    for row, own in zip(rows, links):
        assert [row.totals.first, row.totals.second] == [sum(side.count(",") + 1 for group in row.groups.split(";") for side in [group.split("|")[i]]) if row.groups else 0 for i in (0, 1)]
        assert tuple(row.totals)[2:] == (len(own), sum(counts[link] == highest[link[1]] for link in own), sum(counts[link] for link in own))


def test_groups_end_where_both_sides_end():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 200)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), int(size * share))}) for share in (rng.choice([0.1, 0.8, 1]), rng.choice([0.2, 0.9, 1])))
        inner = alignment.inner_tokens(np.array(a, np.int64), np.array(b, np.int64))
        assert inner == ([i for i, end in enumerate(a) if end not in b], [i for i, end in enumerate(b) if end not in a])


def test_no_documents(spark, no_docs, paths):
    aligned = alignment.align(no_docs, *paths)
    assert aligned.select(alignment.link_totals(spark, F.col("alignment"), alignment.link_counts(aligned))).collect() == []
