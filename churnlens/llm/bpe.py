"""Byte-level BPE: texts to token ids and back, with a vocabulary given as ranks.

Encoding runs a finite-state transducer that is compiled from the merges while
texts are read.  A byte-pair encoding is valid exactly when each pair of
neighbouring tokens is, so an automaton can follow, byte by byte, every token
that may still be open.  Its subsets of open tokens become states on first
use.  Of a token only that matters to what follows which merges its last bytes
could still take part in, so tokens alike in this share their states.

Each step tells the one token that would end the text there.  Where a piece ends,
these lead back from token to token, and the piece's ids are emitted.

Decoding is a second machine: its state is the unfinished UTF-8 sequence that
the last tokens left, so characters split over tokens come out whole.

Defined results: a null text has the ids of an empty one (none), null ids
decode to the empty text, and ids whose bytes are no UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's authors split a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transitions, and pieces of text with their ids, that a worker keeps before it starts afresh; this bounds memory only.
MEMO_ENTRIES = 150_000
MEMO_PIECES = 500_000

#: Of tree nodes with up to so many tokens below, endings that act alike are found out.
COMPARED_TOKENS = 32

#: One bit for each of so many hash values tells which pieces came before; a shared one keeps a piece early.
SEEN_BITS = 1 << 23

_START = (0,)
_NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def ranks_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """The transducer.  ``packed`` gives a piece's ids as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.beginnings: dict[int, tuple] = {}
        self.pairs: dict[int, bool] = {}
        # How tokens end, numbered: before the first token is nothing.
        self.endings: dict[tuple, int] = {(): 0}
        self.ending_list: list[tuple] = [()]
        self.ending_of: dict[int, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.seen = bytearray(SEEN_BITS // 8)
        # The tokens as a tree of bytes: child of (node, byte), and the token that ends at a node.
        self.child: dict[int, int] = {}
        self.ends = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node] = rank
        self.inner = {key >> 8 for key in self.child}
        self.children: dict[int, list[int]] = {}
        for key, node in self.child.items():
            self.children.setdefault(key >> 8, []).append(node)
        self.tokens_below: dict[int, list[int]] = {}
        self.alike: dict[int, int] = {}
        self.first_with: dict[tuple, int] = {}
        self.starts = {token[:i] for token in ranks for i in range(1, len(token))}
        self.forget()

    def forget(self) -> None:
        # Each state maps bytes to the next state and a token; under -1 it keeps what it stands for.
        self.start: dict = {-1: _START}
        self.states = {_START: self.start}
        self.compiled = 0

    def edges(self, token: int) -> tuple[tuple, tuple]:
        """The first and the last part of a token while its bytes are merged: the part, and the ranks at which it appears and goes.

        The lowest rank is merged first, leftmost among equals.  Both are empty for a
        token that its own merges do not rebuild: no text contains it.
        """
        data, clock = self.tokens[token], -1
        parts = [data[i : i + 1] for i in range(len(data))]
        first, last = [(parts[0], clock)], [(parts[-1], clock)]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == _NEVER:
                return (), ()
            i, clock = ranks.index(rank), max(clock, rank)
            parts[i : i + 2] = [self.tokens[rank]]
            if i == 0:
                first.append((parts[0], clock))
            if i == len(parts) - 1:
                last.append((parts[-1], clock))
        return tuple(tuple((*part, after[1]) for part, after in zip(side, [*side[1:], ("", _NEVER)])) for side in (first, last))

    def beginning(self, token: int) -> tuple:
        found = self.beginnings.get(token)
        if found is None:
            found = self.beginnings[token] = self.edges(token)[0]
        return found

    def ending(self, token: int) -> int:
        """Number of a token's last parts, but for those that no token begins with: they never merge to the right."""
        found = self.ending_of.get(token)
        if found is None:
            parts = tuple(part for part in self.edges(token)[1] if part[0] in self.starts)
            found = self.ending_of[token] = self.endings.setdefault(parts, len(self.ending_list))
            if found == len(self.ending_list):
                self.ending_list.append(parts)
        return found

    def may_follow(self, ending: int, right: int) -> bool:
        """Whether the merges keep a token with this ending and the next whole and apart: no merge over their border ever comes first."""
        starts = self.beginning(right)
        for a, a_from, a_to in self.ending_list[ending]:
            for b, b_from, b_to in starts:
                when = max(self.ranks.get(a + b, _NEVER), a_from, b_from)
                if when < a_to and when <= b_to and when < _NEVER:
                    return False
        return bool(starts)

    def fits(self, ending: int, right: int) -> bool:
        pair = ending << 32 | right
        found = self.pairs.get(pair)
        if found is None:
            found = self.pairs[pair] = self.may_follow(ending, right)
        return found

    def below(self, node: int) -> list[int]:
        """The tokens that go on from a node of the tree."""
        found = self.tokens_below.get(node)
        if found is None:
            found, open_nodes = [], [node]
            while open_nodes:
                for child in self.children.get(open_nodes.pop(), ()):
                    if self.ends[child] >= 0:
                        found.append(self.ends[child])
                    open_nodes.append(child)
            self.tokens_below[node] = found
        return found

    def first_alike(self, node: int, ending: int) -> int:
        """The first ending met that the same tokens below ``node`` may follow; -1 if none of them may."""
        tokens = self.below(node)
        if len(tokens) > COMPARED_TOKENS:
            return ending
        follow = tuple(token for token in tokens if self.may_follow(ending, token))
        return self.first_with.setdefault((node, follow), ending) if follow else -1

    def step(self, state: dict, byte: int) -> tuple[dict, int]:
        """The state after one more byte, and the token that ends there if the text does.

        A state lists the tokens that may be open: the tree node reached, and the ending
        of the token before it in the low 32 bits.  The last one is at the root: there, the
        text so far ends with a whole token.
        """
        threads, closed = [], -1
        for thread in state[-1]:
            before = thread & 0xFFFFFFFF
            node = self.child.get(thread >> 32 << 8 | byte)
            if node is None:
                continue
            token = self.ends[node]
            if closed < 0 and token >= 0 and self.fits(before, token):
                closed = token
            if node in self.inner:
                alike = self.alike.get(node << 32 | before)
                if alike is None:
                    alike = self.alike[node << 32 | before] = self.first_alike(node, before)
                if alike >= 0:
                    threads.append(node << 32 | alike)
        after = (*threads, self.ending(closed))
        self.compiled += 1
        found = state[byte] = self.states.setdefault(after, {-1: after}), closed
        return found

    def encode_piece(self, data: bytes) -> list[int]:
        if data in self.ranks:  # a piece that is a token stays one
            return [self.ranks[data]]
        if self.compiled > MEMO_ENTRIES:
            self.forget()
            self.pairs.clear()
            if len(self.alike) > 2 * MEMO_ENTRIES:  # only states refer to these
                self.alike.clear()
                self.first_with.clear()
        state, last, ids = self.start, [], []
        for byte in data:
            state, token = state.get(byte) or self.step(state, byte)
            last.append(token)
        end, sizes = len(last), self.sizes
        while end:
            token = last[end - 1]
            ids.append(token)
            end -= sizes[token]
        return ids[::-1]

    def packed(self, piece: str) -> bytes:
        """A piece's ids, kept from its second time on: most pieces come only once."""
        found = array("i", self.encode_piece(piece.encode())).tobytes()
        at, bit = divmod(hash(piece) % SEEN_BITS, 8)
        if self.seen[at] >> bit & 1:
            if len(self.pieces) >= MEMO_PIECES:
                self.pieces.clear()
                self.seen = bytearray(SEEN_BITS // 8)
            self.pieces[piece] = found
        else:
            self.seen[at] |= 1 << bit
        return found


class Decoder:
    """The UTF-8 machine: ``step`` takes the unfinished bytes and a token to text and unfinished bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.steps: dict[tuple[bytes, int], tuple[str, bytes]] = {}
        # Most tokens are whole characters: from the start state they lead straight back to it.
        self.whole = {rank: text for rank in self.tokens for text, rest in [self.step(b"", rank)] if not rest and "�" not in text}

    def step(self, rest: bytes, token: int) -> tuple[str, bytes]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        machine.setstate((rest, 0))
        return machine.decode(self.tokens.get(token, b"\xff")), machine.getstate()[0]

    def stream(self, ids: Iterable[int]) -> Iterable[str]:
        """Text as it becomes certain, token by token."""
        rest = b""
        for token in ids:
            text = None if rest else self.whole.get(token)
            if text is None:
                found = self.steps.get((rest, token))
                if found is None:
                    if len(self.steps) >= MEMO_ENTRIES:
                        self.steps.clear()
                    found = self.steps[rest, token] = self.step(rest, token)
                text, rest = found
            yield text
        if rest:
            yield "�"

    def decode(self, ids: list[int]) -> str:
        texts = list(map(self.whole.get, ids))
        return "".join(self.stream(ids) if None in texts else texts)


_machines: dict[tuple[type, str], Encoder | Decoder] = {}


def _machine(kind: type, path: str):
    """One machine for each vocabulary and Python worker."""
    if (kind, path) not in _machines:
        _machines[kind, path] = kind(read_ranks(path))
    return _machines[kind, path]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", to: str = "ids") -> DataFrame:
    """``docs`` with column ``to``: the token ids of column ``text`` as ``array<int>``.

    A column of that name is replaced.  ``ranks_path`` must be readable on every
    executor, as the installed files of a tokenizer are.
    """
    split = regex.compile(SPLIT_PATTERN)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        machine = _machine(Encoder, ranks_path)
        known, out, ends = machine.pieces, bytearray(), [0]
        for value in texts:
            pieces = split.findall(value.as_py() or "")
            out += b"".join([known.get(p) or machine.packed(p) for p in pieces])
            ends.append(len(out) // 4)
        values = pa.array(np.frombuffer(out, np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return docs.withColumn(to, ids(F.col(text)))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with column ``to``: the text of the token ids in column ``ids``."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        machine = _machine(Decoder, ranks_path)
        return pa.array([machine.decode(value.values.to_numpy(zero_copy_only=False).tolist() if value.is_valid else []) for value in lists], pa.string())

    return docs.withColumn(to, texts(F.col(ids)))


def token_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to.

    The second digest equals the text's own when nothing was lost on the way.
    """
    path = ranks_path or ranks_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
