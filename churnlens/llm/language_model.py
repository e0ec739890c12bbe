"""How likely texts are under a language model learnt from the same corpus.

Words are counted over all training texts.  From these counts come the shares of
ids and the add-one unigram score that the model is compared with.  The model
reads subword ids; the most frequent words have an id of their own, which
shortens texts and learns their neighbours directly.  Each
text is split into ids once, and these are checkpointed.  The attention model
(:mod:`churnlens.llm.attention`) learns from every training text: in each of a few
rounds, tasks go on from the same weights over texts of their own, and the mean
of their weights, by places learnt from, starts the next round.  Then every text
is scored in overlapping windows, each id once.

The most frequent words' counts go to every task; their number is bounded.  All
other words of a text are joined to their counts by a shuffle, in which no word
is common.

Defined results: a null text is an empty one, of which only the end is scored;
repeated rows get equal scores; without training texts all words are unknown.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.attention import OVERLAP, WINDOW, Adam, Model, packed, unpacked
from churnlens.llm.bpe import MEMO_ENTRIES, SPLIT_PATTERN, ranks_file, read_ranks
from churnlens.llm.text_sql import ascii_lower, words

#: Words whose counts every task holds: a few megabytes.
FREQUENT_WORDS = 100_000
#: The most frequent of these, if seen so often, are ids of their own to the model.
WHOLE_WORDS, WHOLE_COUNT = 60_000, 2
CLASSES, WIDTH = 256, 24
#: Steps that a task makes at least over all rounds, of so many windows each: a small corpus is read several times.
STEPS, WINDOWS = 2_500, 64
ROUNDS, RATE = 10, 1e-2
#: Ids among which a task shuffles windows; a longer text is taken whole.
SHUFFLED_IDS = 1_000_000
#: The most frequent ids, by which the neighbours of all others are described.
NEIGHBOURS = 32

#: Per worker, vocabulary, and whether words have ids of their own: the ids of words seen.
_known: dict[tuple[str, bool], WordIds] = {}


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 7 == 2


class WordIds(dict):
    """Packed ids of words: their own in ``whole``, else those of their subwords, of which a bounded number is kept."""

    def __init__(self, ranks_path: str, whole: dict[str, bytes]):
        import tiktoken

        super().__init__(whole)
        self.whole = whole
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= len(self.whole) + MEMO_ENTRIES:
            self.clear()
            self.update(self.whole)
        found = self[word] = array("i", self.encode(" " + word)).tobytes()
        return found


def _word_ids(ranks_path: str, whole: dict[str, bytes]) -> Callable[[str], bytes]:
    """A function from a word to its packed ids."""
    key = ranks_path, bool(whole)
    if key not in _known or _known[key].whole is not whole and whole:
        _known[key] = WordIds(ranks_path, whole)
    return _known[key].__getitem__


def _words(text: str | None) -> list[str]:
    """ASCII-lower-cased words between ASCII white space, as :func:`word_counts` counts them."""
    joined = b" ".join((text or "").encode().lower().split()).decode()
    return joined.split(" ") if joined else []


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, count)`` over all texts, without the ends."""
    return docs.select(F.explode(words(ascii_lower(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("count"))


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, in order.

    Each partition sends its own ``n`` first rows to the driver, so rarer words are dropped before, by how many words have each count.
    """
    left, least = n, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).collect():  # few counts differ
        left, least = left - row.words, row["count"]
        if left <= 0:
            break
    return counts.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(n)


def id_counts(counts: DataFrame, ranks_path: str, shared: Broadcast) -> DataFrame:
    """``(id, count)``: how often each id stands in the counted words.

    ``shared`` has the words with an id.  Their subwords count once for each such word: a new word is made of them as well.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, subwords = _word_ids(ranks_path, shared.value), _word_ids(ranks_path, {})
        total = np.zeros(0, np.int64)
        for batch in batches:
            listed = batch.column("word").to_pylist()
            new = [word for word in listed if word in shared.value]
            packed = [*map(ids_of, listed), *map(subwords, new)]
            ids = np.frombuffer(b"".join(packed), "<i4")
            times = np.repeat([*batch.column("count").to_pylist(), *[1] * len(new)], [len(p) // 4 for p in packed])
            more = np.bincount(ids, times).astype(np.int64)
            total = np.pad(total, (0, max(0, len(more) - len(total)))) + np.pad(more, (0, max(0, len(total) - len(more))))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])

    return counts.mapInArrow(split, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))


def encoded(texts: DataFrame, ranks_path: str, shared: Broadcast, end: int) -> DataFrame:
    """``texts`` with their ``ids``, closed by ``end`` and packed, in the place of ``text``; ``version`` is its hash.

    ``shared`` has the words with an id, and the logarithms of the frequent words' counts, one added.  Per text there
    are ``n_tokens``, of which ``n_known`` are frequent words, whose ``logs`` are summed, and the ``rest`` of its words.
    """
    stop = np.array([end], "<i4").tobytes()

    @F.arrow_udf("ids binary, n_tokens bigint, n_known bigint, logs double, rest array<string>")
    def encode(texts: pa.Array) -> pa.Array:
        whole, logs = shared.value
        ids_of, out = _word_ids(ranks_path, whole), []
        for text in texts:
            own = _words(text.as_py())
            found = list(map(logs.get, own))
            rest = [word for word, log in zip(own, found) if log is None]
            out.append((b"".join([*map(ids_of, own), stop]), len(own) + 1, len(own) - len(rest), sum(filter(None, found)), rest))
        names, types = ("ids", "n_tokens", "n_known", "logs", "rest"), (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array([row[i] for row in out], t) for i, t in enumerate(types)], names)

    others = [name for name in texts.columns if name != "text"]
    return texts.select(*others, F.xxhash64("text").alias("version"), encode("text").alias("s")).select(*others, "version", "s.*")


def _unpacked_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts laid end to end, and their sizes."""
    packed = ids.to_pylist()
    return np.frombuffer(b"".join(packed), "<i4"), np.array([len(p) // 4 for p in packed])


def _id_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and sizes of whole texts, at least so many ids at a time until the last."""
    held, n = [], 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            held.append(_unpacked_ids(batch.column("ids")[at : at + 64]))
            n += len(held[-1][0])
            if n >= least:
                yield tuple(map(np.concatenate, zip(*held)))
                held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def neighbours(texts: DataFrame, shares: np.ndarray) -> np.ndarray:
    """For each id, how often each of the :data:`NEIGHBOURS` most frequent ids comes shortly before it, then after it."""
    marks = np.full(len(shares), -1)
    marks[np.argsort(-shares, kind="stable")[:NEIGHBOURS]] = np.arange(NEIGHBOURS)
    width = 2 * NEIGHBOURS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(marks) * width, np.int64)
        for ids, sizes in _id_batches(batches, 100_000):
            mark = marks[ids]
            at = np.flatnonzero(mark >= 0)
            ends = np.cumsum(sizes)
            text = np.searchsorted(ends, at, "right")
            start, end, mark = (ends - sizes)[text], ends[text], mark[at]
            for shift in (1, 2, 3, 4):
                for other, base in ((at + shift, 0), (at - shift, NEIGHBOURS)):
                    same = (other >= start) & (other < end)
                    np.add.at(total, ids[other[same]].astype(np.int64) * width + base + mark[same], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["pair", "count"])

    found = texts.select("ids").mapInArrow(count, "pair int, count bigint").groupBy("pair").agg(F.sum("count").cast("float").alias("count")).toArrow()
    near = np.zeros(len(marks) * width, np.float32)
    near[found["pair"].to_numpy()] = found["count"].to_numpy()
    return near.reshape(-1, width)


def id_classes(near: np.ndarray, shares: np.ndarray, classes: int, parts: dict[int, np.ndarray], seed: int = 7) -> np.ndarray:
    """A class for each id, so that ids with like neighbours share one.

    The most frequent ids have classes of their own.  The others are grouped by
    k-means over their :func:`neighbours`; an id that the texts hardly have goes
    by its ``parts``, the subwords of a word.
    """
    single = classes // 2
    ranked = np.argsort(-shares, kind="stable")
    out = np.full(len(shares), -1)
    out[ranked[:single]] = np.arange(single)
    for word, own in parts.items():
        if near[word].sum() < 8:
            near[word] += near[own].sum(0) / (1 + near[own].sum())
    rest = ranked[single:]
    seen = rest[near[rest].sum(1) >= 0.5]
    points = near[seen]
    points /= np.maximum(1, points.sum(1, keepdims=True))
    np.sqrt(points, out=points)
    groups = classes - single - 1
    out[rest] = classes - 1  # ids that the texts hardly have
    if len(seen) > groups:
        weight = shares[seen]
        centres = points[np.random.default_rng(seed).choice(len(seen), groups, replace=False, p=weight / weight.sum())]
        for _ in range(12):
            own = np.concatenate([np.argmax(points[at : at + 8192] @ centres.T - 0.5 * (centres**2).sum(1), 1) for at in range(0, len(points), 8192)])
            for g in range(groups):
                if (own == g).any():
                    centres[g] = np.average(points[own == g], 0, weight[own == g])
        out[seen] = single + own
    return out


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of weights, added up."""
    total, n = 0.0, 0
    for batch in batches:
        for row, places in zip(batch.column("row"), batch.column("places").to_pylist()):
            total, n = total + np.frombuffer(row.as_py()), n + places
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([n])], ["row", "places"])


def train(texts: DataFrame, model: Model, classes: np.ndarray, n_ids: float) -> tuple[Model, int]:
    """The model after learning from all ``texts``, of about ``n_ids`` ids, and from how many places it learnt."""
    steps = max(1.0, n_ids / (WINDOW - OVERLAP) / WINDOWS)
    tasks = max(1, int(steps / STEPS))
    passes = int(np.ceil(STEPS * tasks / steps))
    class_of = texts.sparkSession.sparkContext.broadcast(classes.astype(np.int16))
    fold = F.pmod("version", F.lit(ROUNDS))
    state, learnt = packed(model, Adam(model.weights)), 0
    for number in range(ROUNDS):
        rate = RATE * (1 - 0.98 * (number + 0.5) / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch], state: np.ndarray = state, rate: float = rate, number: int = number) -> Iterator[pa.RecordBatch]:
            (own, adam), n = unpacked(state, model), 0
            for ids, sizes in _id_batches(batches, SHUFFLED_IDS):
                for again in range(-(-passes // ROUNDS)):
                    n += own.train(class_of.value[ids], sizes, adam, rate, WINDOWS, seed=100 * number + again)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([(packed(own, adam) * n).tobytes()]), pa.array([n])], ["row", "places"])

        # Over all rounds, each text's turn comes as often as there are passes.
        turn = texts.where(F.pmod(fold - number * passes, F.lit(ROUNDS)) < passes).select("ids").coalesce(tasks)
        sums = turn.mapInArrow(learn, "row binary, places bigint").repartition(int(np.ceil(tasks**0.5))).mapInArrow(_sums, "row binary, places bigint").collect()
        places = sum(row.places for row in sums)
        if places:
            state, learnt = sum(np.frombuffer(row.row) for row in sums) / places, learnt + places
    return unpacked(state, model)[0], learnt


def whole_words(frequent: list[str], end: int) -> dict[str, bytes]:
    """Packed ids of the words that have one of their own."""
    return {word: np.array([end + 1 + i], "<i4").tobytes() for i, word in enumerate(frequent)}


def fit(texts: DataFrame, counts: DataFrame, frequent: list[str], ranks_path: str) -> dict:
    """The model learnt from ``texts``, see :func:`fit_ids`."""
    end = len(read_ranks(ranks_path))
    whole = whole_words(frequent, end)
    shared = texts.sparkSession.sparkContext.broadcast((whole, {}))
    ids = encoded(texts.where("text is not null").select("text"), ranks_path, shared, end).select("version", "ids")
    return fit_ids(ids.checkpoint(), counts, whole, ranks_path, end)


def fit_ids(texts: DataFrame, counts: DataFrame, whole: dict[str, bytes], ranks_path: str, end: int) -> dict:
    """The model learnt from :func:`encoded` texts as plain values: weights, the class of each id, its log share of the class, and from how many places it learnt."""
    subwords = _word_ids(ranks_path, {})
    parts = {end + 1 + i: np.frombuffer(subwords(word), "<i4") for i, word in enumerate(whole)}
    found = id_counts(counts, ranks_path, texts.sparkSession.sparkContext.broadcast(whole)).collect()  # one row for each id at most
    shares = np.full(end + 1 + len(whole), 0.1)
    for row in found:
        shares[row.id] += row["count"]
    shares[end] += texts.count()
    classes = id_classes(neighbours(texts, shares), shares, CLASSES, parts)
    of_class = np.bincount(classes, shares, CLASSES)
    model = Model.new(CLASSES, WIDTH, np.maximum(of_class, 0.5) / of_class.sum())
    model, learnt = train(texts, model, classes, shares.sum() - 0.1 * len(shares))
    return {"weights": model.weights, "classes": classes.astype(np.int16), "log_share": np.log(shares / of_class[classes]), "learnt": learnt}


def score(docs: DataFrame, train: DataFrame | Column, ranks_path: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``train`` has the texts to learn from, or tells which rows of ``docs`` these are; then each text is encoded only once.
    """
    spark, inside = docs.sparkSession, isinstance(train, Column)
    texts = docs.where(train) if inside else train
    counts = word_counts(texts).checkpoint()
    ends = texts.count()
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = size.n + ends, size.v + (ends > 0)
    frequent = {row.word: float(np.log10(row["count"] + 1)) for row in most_frequent(counts, FREQUENT_WORDS).collect()}
    own = [word for word, log in frequent.items() if log >= np.log10(WHOLE_COUNT + 1)][:WHOLE_WORDS]
    end = len(read_ranks(ranks_path))
    whole = whole_words(own, end)
    learnt = train & F.col("text").isNotNull() if inside else F.lit(False)
    rows = encoded(docs.select("doc_id", learnt.alias("learnt"), "text"), ranks_path, spark.sparkContext.broadcast((whole, frequent)), end).checkpoint()
    shared = spark.sparkContext.broadcast(fit_ids(rows.where("learnt"), counts, whole, ranks_path, end) if inside else fit(train, counts, own, ranks_path))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        fitted, out = shared.value, []
        model = Model(fitted["weights"])
        for at in range(0, len(texts), 64):
            ids, sizes = _unpacked_ids(texts[at : at + 64])
            values = model.log_probabilities(fitted["classes"][ids], sizes) + fitted["log_share"][ids]
            out.append(np.add.reduceat(values, np.cumsum(sizes) - sizes) / np.log(10))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    # A row for each text, and one for each known word that is left.
    none = F.lit(None)
    heads = rows.select("doc_id", "version", "n_tokens", "n_known", "logs", scored("ids").alias("score"))
    left = rows.select("doc_id", "version", F.explode("rest").alias("word")).join(counts, "word").select(
        "doc_id", "version", none.cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"), F.log10(F.col("count") + 1).alias("logs"), none.cast("double").alias("score")
    )
    summed = heads.union(left).groupBy("doc_id", "version").agg(
        F.count("n_tokens").alias("rows"), F.max("n_tokens").alias("n_tokens"), F.max("score").alias("score"), F.sum("n_known").alias("n_known"), F.sum("logs").alias("logs")
    )
    # Repeated rows were summed together; each gets its part.  The end is known if there are training texts.
    known = (F.col("n_known") / F.col("rows")).cast("long") + int(ends > 0)
    logs = F.col("logs") / F.col("rows") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return summed.select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), logs.alias("base_score"), "score", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy")
    ).drop("copy")


def document_scores(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's score and unigram score; those with a remainder of 2 were not learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return score(docs, ~out, ranks_path or ranks_file()).withColumn("held_out", out)
