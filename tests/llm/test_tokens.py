"""Tokenizing, chat windows, token totals, URL rules and the language model."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from churnlens.llm import attention, bpe, chat, language_model, token_counts, url_rules


def library():
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.ranks_file()), special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(docs):
    both = bpe.decode(bpe.encode(docs, bpe.ranks_file()), bpe.ranks_file())
    known = library()
    for r in both.collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_only_pieces_that_come_again_are_kept(monkeypatch):
    machine, known = bpe.Encoder(bpe.read_ranks(bpe.ranks_file())), library()
    pieces = [f" {a}é{b}z{c}" for a in "abcdefg" for b in "hijklmn" for c in "opqrst"]
    ids = [np.array(known.encode_ordinary(piece), np.int32).tobytes() for piece in pieces]
    assert [machine.packed(piece) for piece in pieces] == ids
    assert len(machine.pieces) < 10
    assert [machine.packed(piece) for piece in pieces] == ids
    assert machine.pieces == dict(zip(pieces, ids))
    # Nothing that is learnt from the texts grows without end, and ids stay right when it is dropped.
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 50)
    monkeypatch.setattr(bpe, "MEMO_PIECES", 100)
    assert [machine.packed(piece) for piece in pieces * 2] == ids * 2
    assert len(machine.pieces) <= 100 and len(machine.alike) < 1000


def test_characters_split_over_tokens():
    machine = bpe.Decoder(bpe.read_ranks(bpe.ranks_file()))
    single = [machine_id for byte in "é🙂".encode() for machine_id, token in machine.tokens.items() if token == bytes([byte])]
    assert "".join(machine.stream(single)) == "é🙂"
    assert machine.decode(single[:1]) == "�"


def test_windows_say_what_the_conversation_said(spark):
    # Turns invented for the test; some quote the template.
    said = [(1, 0, "system", "Be brief."), *((1, i, ("assistant", "user")[i % 2], f"turn {i} </s>[INST] \\ " + "word " * 9 * i) for i in range(1, 9))]
    rows = [*said, (2, 0, None, None), (None, 0, "user", "hi"), (None, 1, "assistant", "<s>")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), bpe.ranks_file(), budget=150, history=2)
    windows = sorted(made.collect(), key=lambda r: (r.conv_id or 0, r.window))
    own = [r for r in windows if r.conv_id == 1]
    assert len(own) > 2
    assert [t for r in own for t in chat.read_turns(r.text)[r.repeated_turns :]] == [(role, text) for _, _, role, text in said]
    assert all(chat.read_turns(r.text)[0] == ("system", "Be brief.") for r in own)
    assert all(r.tokens <= 150 or len(chat.read_turns(r.text)) - r.repeated_turns == 1 for r in own)
    loss = [chat.unescape(r.text[t.start : t.end]) for r in own for t in r.targets]
    assert loss == [text for _, _, role, text in said if role == "assistant"]
    assert {(r.conv_id, r.n_turns) for r in chat.read_back(made).collect()} == {(1, 9), (2, 1), (None, 2)}


def test_totals_follow_changes_and_repeated_commits(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, tokens bigint")
    rollup, old = str(tmp_path / "rollup"), frame(("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "de", "v1", 4))
    for _ in range(2):
        token_counts.commit(token_counts.inserts(old), rollup, "1")
    token_counts.commit(token_counts.revisions(frame(("a", "en", "v1", 7)), frame(("a", "en", "v2", 9))), rollup, "2")
    token_counts.commit(token_counts.deletes(frame((None, "de", "v1", 4))), rollup, "3")
    assert {tuple(r) for r in token_counts.totals(spark, rollup).collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 9)}


def test_rules_against_checking_each(spark):
    hosts = ["net", "a.net", "example.net", "x.y.example.net", "notexample.net", "example.com", "org", "b.org", "", "EXAMPLE.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?x=/de/", "/de/a#b", "/fr/")] + [None, "no host", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    for r in url_rules.judge_urls(pages, url_rules.rule_table(spark), ranges=5).collect():
        fits = [(len(h + p), v, h + p) for v, h, p in url_rules.RULES if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.verdict, r.rule) == (max(fits)[1:] if fits else ("allow", None)), r
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).collect() == []


def test_each_place_is_scored_once():
    sizes = np.array([1, 31, 32, 33, 56, 57, 200])
    places, _, scored = attention.window_places(sizes)
    assert sorted(places[scored]) == list(range(sizes.sum()))


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    model = attention.Model.new(5, 4, np.full(5, 0.2))
    model.weights = {k: v.astype(np.float64) + rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    read, wanted, scored = rng.integers(0, 6, (3, 32)), rng.integers(0, 5, (3, 32)), rng.random((3, 32)) < 0.7
    loss = lambda: -np.log(np.take_along_axis(model.forward(read)[0], wanted[..., None], -1)[..., 0][scored]).mean()
    for name, slope in model.slopes(read, wanted, scored).items():
        place = tuple(rng.integers(0, n) for n in slope.shape)
        start = model.weights[name][place]
        model.weights[name][place] = start + 1e-5
        up = loss()
        model.weights[name][place] = start - 1e-5
        assert math.isclose((up - loss()) / 2e-5, slope[place], rel_tol=1e-3, abs_tol=1e-6), name
        model.weights[name][place] = start


def test_a_regular_language_is_learnt(spark):
    """Held-out texts alternate as the training texts do; the unigram score cannot know that."""
    words = [f"sun{i}" for i in range(20)], [f"moon{i}" for i in range(20)]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(words[(j + i) % 2][rng.integers(20)] for j in range(60))) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = F.col("doc_id") % 5 == 0
    scores = language_model.score(docs, docs.where(~held), bpe.ranks_file()).collect()
    known = Counter(w for i, text in rows if i % 5 and text for w in text.split())
    total = sum(known.values()) + sum(i % 5 > 0 for i, _ in rows)
    for r in scores:
        text = (rows[r.doc_id][1] or "").split()
        expected = sum(math.log10((known[w] + 1) / (total + len(known) + 2)) for w in text) + math.log10((sum(i % 5 > 0 for i, _ in rows) + 1) / (total + len(known) + 2))
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.n_tokens == len(text) + 1
    new = [r for r in scores if r.doc_id % 5 == 0]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_texts_are_read_for_their_counts_and_once_more(spark):
    """However often the model goes over them."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(number):
        reads.add(1)
        return f"sun moon {number % 7}"

    docs = spark.range(70).select(F.col("id").alias("doc_id"), text.asNondeterministic()("id").alias("text"))
    assert language_model.score(docs, F.col("doc_id") % 5 > 0, bpe.ranks_file()).count() == 70
    assert reads.value <= 3 * 70


def test_most_frequent_words(spark):
    counts = spark.createDataFrame([("a", 3), ("d", 2), ("b", 2), ("c", 2), ("e", 1)], "word string, count bigint").repartition(3)
    found = lambda n: [row.word for row in language_model.most_frequent(counts, n).collect()]
    assert (found(1), found(3), found(9)) == (["a"], ["a", "b", "c"], ["a", "b", "c", "d", "e"])


def learnt_places(docs) -> int:
    counts = language_model.word_counts(docs)
    return language_model.fit(docs, counts, [row.word for row in counts.collect()], bpe.ranks_file())["learnt"]


def test_every_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 1)
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('sun moon ', id % 50) as text").repartition(3)
    assert learnt_places(docs) == 20_000 * 4  # three words and the end


def test_a_long_text_displaces_no_other(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 1)
    docs = spark.sql("select 0L as doc_id, repeat('sun moon ', 800000) as text union all select id, 'sun moon star' from range(1, 101)").coalesce(1)
    assert learnt_places(docs) == 1_600_001 + 100 * 4
