"""Rearranged texts, against cutting each with a regular expression.  All texts are invented for the tests."""

from __future__ import annotations

import hashlib
import re

from churnlens.llm import fill_in_middle

MARKED = ["a <P> b", "<S>", "x<M>", "<P", "M> <", "<<P >>", "é<", "🙂" * 9, "ab" * 4 + "é", "Ünï", "a", "\n", "A-z[`{@", "abcdefgh", "abcdefg é"]


def expected(key, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", prefix, middle, suffix, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, suffix, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs) -> list:
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("restored", fill_in_middle.restore(made["fim.output"], made["fim.form"])).collect()
    for r in rows:
        assert tuple(r.fim) == expected(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    return rows


def test_texts_are_cut_at_units_and_restored(docs):
    assert len(check(docs)) == docs.count()


def test_every_length_form_and_mark(spark):
    texts = MARKED + [("word é1 " * 9)[:i] for i in range(60)]
    rows = check(spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts * 5)], "doc_id bigint, text string, fim int"))
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}


def test_no_documents(no_docs):
    assert fill_in_middle.fill_in_middle(no_docs).collect() == []
