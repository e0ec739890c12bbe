"""Quality rules and decontamination, against plain Python; and the plans' freedom from Python."""

from __future__ import annotations

import re
from collections import Counter

from churnlens.llm import decontamination, quality


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    often = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(often)


def test_counts_and_verdicts(docs):
    judged = quality.judge(docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = judged.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert "Python" not in judged._jdf.queryExecution().toString()


def test_symbols_are_rejected_and_plain_texts_kept(spark):
    plain = [(i, " ".join(f"word{i * j % 89} goes{j}" for j in range(40 + i)), "en", "web") for i in range(60)]
    noisy = [(100 + i, " ".join(f"wo{j}### go{i}$$$" for j in range(40)), "en", "web") for i in range(15)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(plain + noisy, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == {row[0]: row[0] < 100 for row in plain + noisy}


def test_passages_are_found_exactly(spark, docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    items = [(1, " ".join(texts[3].split()[5:40])), (2, texts[9].upper()), (3, "a b"), (4, None), (5, "none of these words is there"), (6, texts[3])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    found = {r.doc_id: r for r in decontamination.find_passages(docs, decontamination.passages(table)).collect()}
    for doc, text in texts.items():
        words, hit, ids = normal(text), set(), set()
        for item, own in items:
            own = normal(own)
            for i in range(max(1, len(own) - 9) if own else 0):
                part = own[i : i + 10]
                for k in range(len(words) - len(part) + 1):
                    if words[k : k + len(part)] == part:
                        hit |= set(range(k, k + len(part)))
                        ids.add(str(item))
        assert {p for m in found[doc].matches for p in m.places} == hit
        assert {i for m in found[doc].matches for i in m["items"]} == ids


def test_words_near_their_place_match_within_the_slop(spark):
    docs = spark.createDataFrame([(1, "the red old fox jumps over"), (2, "red and then the fox later jumps")], "doc_id bigint, text string")
    wanted = decontamination.passages(spark.createDataFrame([(1, "red fox jumps")], "item_id bigint, text string"))
    hits = lambda slop: {r.doc_id for r in decontamination.find_passages(docs, wanted, slop).collect() if r.matches}
    assert hits(0) == set() and hits(1) == {1}


def test_no_documents(spark, no_docs):
    wanted = decontamination.passages(spark.createDataFrame([(1, "some words")], "item_id bigint, text string"))
    assert quality.judge(no_docs).collect() == decontamination.find_passages(no_docs, wanted).collect() == []
