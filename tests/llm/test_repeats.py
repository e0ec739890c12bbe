"""Removal of repeated words and bytes, against looking up every window in a dict."""

from __future__ import annotations

import random

import pytest

from churnlens.llm import repeated_bytes, repeated_words, repeats
from conftest import texts_by_row


def first_places(texts, window, units):
    first, out = {}, {}
    for doc, text in texts:
        own = units((text or "").encode())
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), (doc, i))
    for doc, text in texts:
        own = units((text or "").encode())
        gone = [False] * len(own)
        end = 0
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] != (doc, i):
                for k in range(max(i, end), i + window):
                    gone[k] = True
                end = i + window
        out[doc] = [u for u, g in zip(own, gone) if not g]
    return out


def test_words_that_repeat_are_removed(docs):
    expected = first_places(texts_by_row(docs), 20, bytes.split)
    found = repeated_words.remove_repeated_words(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.kept.text for r in found} == {doc: b" ".join(kept).decode() for doc, kept in expected.items()}
    assert any(r.kept.n_removed for r in found)


def test_windows_dealt_out_singly_give_the_same_words(docs, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 1)
    expected = first_places(texts_by_row(docs), 20, bytes.split)
    assert {r.doc_id: r.kept.text for r in repeated_words.remove_repeated_words(docs).collect()} == {doc: b" ".join(kept).decode() for doc, kept in expected.items()}


def test_bytes_that_repeat_are_removed(docs):
    expected = first_places(texts_by_row(docs), 100, list)
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: bytes(r.kept.data) for r in found} == {doc: bytes(kept) for doc, kept in expected.items()}


def test_a_common_phrase_in_many_surroundings_is_not_compared_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 20, raising=False)
    rng = random.Random(4)
    side = lambda: "".join(rng.choice("abcdefgh") for _ in range(150))
    ends = [side() for _ in range(30)]
    rows = [(i, side() + "the same phrase of more than ninety bytes stands in each of these texts, whatever comes around it" + ends[i % 30]) for i in range(90)]

    whole = repeated_bytes._comparer(100)

    def compare(stretches, counts, places):
        assert len(stretches) <= 20
        return whole(stretches, counts, places)

    monkeypatch.setattr(repeated_bytes, "_comparer", lambda window: compare)
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: bytes(r.kept.data) for r in found} == {doc: bytes(kept) for doc, kept in first_places(rows, 100, list).items()}


@pytest.mark.parametrize("remove", [repeated_words.remove_repeated_words, repeated_bytes.remove_repeated_bytes])
def test_no_documents(no_docs, remove):
    assert remove(no_docs).collect() == []


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_suffixes_come_in_order_with_equal_ones_together(letters):
    rng = random.Random(1)
    suffixes = ["".join(rng.choice(letters) for _ in range(rng.choice([5, 30, 60]))).encode() for _ in range(300)]
    suffixes += [b"c" * 40 + s for s in suffixes[:80]] + suffixes[:50]
    order = [pair for group in repeated_bytes.shallow_sort(suffixes) for pair in repeated_bytes.trie_order(group)]
    assert [s for s, n in order for _ in range(n)] == sorted(suffixes)


def test_few_and_many_variants_are_settled_alike(monkeypatch):
    rng = random.Random(2)
    core = bytes(rng.choice(b"abcd") for _ in range(60))
    side = lambda: bytes(rng.choice(b"xy") for _ in range(2)) + b"-" * 38
    stretches = list(dict.fromkeys(side() + core + side() for _ in range(9)))
    args = (stretches, [41] * len(stretches), [50] * len(stretches))
    few = repeated_bytes._comparer(100)(*args)
    monkeypatch.setattr(repeated_bytes, "FEW", 0)
    assert few == repeated_bytes._comparer(100)(*args) and any(few)
