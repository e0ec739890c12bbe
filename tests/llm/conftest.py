"""Small document tables with the rows that break naive code.  All texts are invented for the tests."""

from __future__ import annotations

import random

import pytest

LONG = " ".join(f"w{i % 977}x{i // 977}" for i in range(30_000))


def corpus() -> list[tuple]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "re", "sá"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randint(55, 160))) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", f"{texts[2]} {passage} {texts[3]}", f"{passage}\n{texts[4]}", passage.upper()]
    texts += [None, "", " \t\n", "one", "a b", "ab " * 400, "x" * 900, LONG, f"{texts[5]} {LONG[5000:9000]}", "héé 🙂🙂   \x1c 12,5 <s>[/INST]\\ don't"]
    return [(i if i != 7 else None, text, ("en", "de", None)[i % 3], "web" if i % 4 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with null ids, texts, languages and sources, a repeated row, and columns that operators name their results by."""
    rows = corpus()
    rows.append(rows[20])
    names = "doc_id bigint, text string, lang string, source string, ids string, n_words int, block int, ranges string"
    return spark.createDataFrame([(*row, "kept", 1, 2, "kept") for row in rows], names).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


def texts_by_row(docs) -> list[tuple]:
    """``(doc_id, text)`` in the order that defines which occurrence is the first; null ids lead."""
    return sorted(((row.doc_id, row.text) for row in docs.select("doc_id", "text").distinct().collect()), key=lambda r: (r[0] is not None, r[0] or 0))
