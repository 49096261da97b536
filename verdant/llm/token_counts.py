"""Count a byte-level BPE tokenizer's tokens with compiled finite-state transducers.

Two deterministic transducers replace the tokenizer:

*Splitter.*  The split into pieces (contractions, words, numbers, symbols,
blanks) has a dozen states over classes of characters.  A transition marks
where pieces begin.  A long run of text is cut into chunks; each chunk's map
from every entry state to its exit state is computed for all chunks at once,
the maps are composed by a parallel prefix scan, and that gives the state in
which each chunk really begins.

*Merger.*  Inside a piece, a state holds what the merges can still change: the
bytes that may begin a longer token, and which token ends after each of them.
A transition on a byte is annotated with the change of the token count.  States
are compiled when first reached and kept, up to a bound.

Null and empty texts have no tokens.  Texts of any length take the same way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.common import table

# Classes of characters.  C: s, t, m, d, which end a contraction by themselves.
C, R, V, E, LL, LETTER, NUMBER, SPACE, BLANK, QUOTE, OTHER, END = range(12)
# States, named for what was read.  Q*: a piece that begins with an apostrophe.
FRESH, WORD, DIGITS, SYMBOLS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, Q, QR, QV, QL = range(12)
CHUNK = 512
#: After so many characters, the states from which a chunk may begin have nearly always met in one.
AHEAD = 16


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """next[state, class] and starts[state, class]: bit k is set if a piece begins k characters before the one read."""
    letters = (C, R, V, E, LL, LETTER)
    first = dict.fromkeys(letters, WORD) | {NUMBER: DIGITS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, QUOTE: Q, OTHER: SYMBOLS, END: FRESH}
    to = np.zeros((12, 12), np.uint8)
    starts = np.zeros((12, 12), np.uint8)
    for state in range(12):
        for c in range(12):
            to[state, c], starts[state, c] = first[c], 1  # unless a rule below goes on with the piece
    for c in letters:
        to[WORD, c], starts[WORD, c] = WORD, 0
        for state in (ONE_SPACE, SPACES):
            to[state, c], starts[state, c] = WORD, 2 * (state == SPACES)
    for state in (DIGITS, ONE_SPACE, SPACES):
        to[state, NUMBER], starts[state, NUMBER] = DIGITS, 2 * (state == SPACES)
    for state in (SYMBOLS, ONE_SPACE, SPACES, Q):
        for c in (QUOTE, OTHER):
            to[state, c], starts[state, c] = SYMBOLS, 2 * (state == SPACES)
    for state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
        to[state, SPACE], starts[state, SPACE] = SPACES, 0
        to[state, BLANK], starts[state, BLANK] = BLANKS, 0
        starts[state, END] = 0
    for c in (*letters, NUMBER, QUOTE, OTHER):
        starts[BLANKS, c] = 3  # the last blank is a piece of its own
    for c, state in ((R, QR), (V, QV), (LL, QL)):
        to[Q, c], starts[Q, c] = state, 0
    to[Q, C], starts[Q, C] = FRESH, 0
    for state, c in ((QR, E), (QV, E), (QL, LL)):
        for other in range(12):  # no contraction after all: the letter begins a word
            to[state, other], starts[state, other] = to[WORD, other], starts[WORD, other] | 2
        to[state, c], starts[state, c] = FRESH, 0
    starts[:, END] &= 2
    return to, starts


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, c in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\p{White_Space}", BLANK)):
        out[[ord(x) for x in regex.findall(pattern, every)]] = c
    for chars, c in (("stmd", C), ("r", R), ("v", V), ("e", E), ("l", LL), (" ", SPACE), ("'", QUOTE)):
        out[[ord(x) for x in chars]] = c
    return out


#: The tables in one dimension: states are written as their row's offset, so that a step is one lookup at state + class.
NEXT, STARTS = (table.astype(np.intp).ravel() for table in _splitter())
NEXT *= 12


def entry_states(columns: np.ndarray) -> np.ndarray:
    """The state in which each chunk, a column of classes, begins, if the first begins fresh."""
    maps = np.tile(np.arange(0, 144, 12), (columns.shape[1], 1))
    for row in columns[:AHEAD]:
        maps = NEXT.take(maps + row[:, None])
    met = (maps == maps[:, :1]).all(axis=1)
    for chunks, states in ((met, 1), (~met, 12)):  # where all states have met, one stands for all
        part = maps[chunks, :states]
        for row in columns[AHEAD:, chunks]:
            part = NEXT.take(part + row[:, None])
        maps[chunks] = part
    step = 1
    while step < len(maps):  # after each round, a row's map covers twice as many chunks up to it
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step] // 12, axis=1)
        step *= 2
    return np.concatenate([[FRESH], maps[:-1, FRESH]])


def pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The UTF-8 pieces of all texts in order, and for each piece the number of its text."""
    joined = "\0".join(texts) + "\0"
    n = len(joined)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    classes = np.full((n // CHUNK + 1) * CHUNK, END, np.uint8)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    classes[:n] = _classes()[codes]
    classes[ends] = END
    columns = classes.reshape(-1, CHUNK).T.astype(np.intp, order="C")
    state = entry_states(columns)
    marks = np.empty(columns.shape, np.uint8)
    for i, row in enumerate(columns):
        marks[i] = STARTS.take(state + row)
        state = NEXT.take(state + row)
    marks = marks.T.ravel()
    begins = (marks & 1).astype(bool)
    begins[:-1] |= (marks[1:] & 2) > 0
    begins[ends] = True
    at = np.flatnonzero(begins[:n])
    sizes = np.ones(n, np.int8)
    for least in (0x80, 0x800, 0x10000):
        sizes += codes >= least
    offsets = np.append(0, np.cumsum(sizes))[np.append(at, n)].astype(np.int32)
    data = pa.py_buffer(joined.encode("utf-8", "surrogatepass"))
    found = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), data])
    own = classes[at] != END
    return found.filter(pa.array(own)), np.searchsorted(ends, at[own])


class Merger:
    """Token counts of pieces by a transducer compiled from a merge list."""

    #: All compiled states are forgotten beyond this number, and pieces not met again in the last so many new ones, to bound memory.
    MAX_STATES = 150_000
    MAX_PIECES = 150_000
    NEVER = 1 << 30

    def __init__(self, tokens: list[bytes], merges: list[tuple[bytes, bytes]]):
        self.parts, self.made, self.rank = {}, {}, {}
        for rank, (a, b) in enumerate(merges):
            self.rank.setdefault((a, b), rank)
            self.parts.setdefault(a + b, (a, b))
            self.made.setdefault(a + b, rank)
        self.tokens = set(tokens)
        self.begins = {t[:i] for t in tokens for i in range(1, len(t))}
        self.counts: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}
        self.forget()

    def forget(self) -> None:
        # A state: [suffix that may begin a token, ((last token, count) after each of its bytes), transitions].
        self.start = [b"", ((b"", 0),), {}]
        self.states = {(b"", ((b"", 0),)): self.start}

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether the merges leave token ``b`` after token ``a`` as they are.

        Goes back in time: whichever of the two parts at the seam was made last
        is taken apart, and the seam must not have been merged before that.
        """
        until = self.NEVER
        while a:
            seam = self.rank.get((a, b), self.NEVER)
            if seam < until:
                return False
            made_a, made_b = self.made.get(a, -1), self.made.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until, a = made_a, self.parts[a][1]
            else:  # merges of one rank go from left to right, so the seam would have come first
                until, b = made_b + 1, self.parts[b][0]
        return True

    def compile(self, state: list, byte: int) -> tuple[list, int]:
        """The transition of ``state`` on ``byte``: the next state and by how much the token count changes."""
        suffix, ends, moves = state
        text = suffix + bytes([byte])
        for i, (last, count) in enumerate(ends):  # the longest token first; exactly one fits what came before
            token = text[i:]
            if token in self.tokens and self.stay_apart(last, token):
                break
        now = count + 1
        change = now - ends[-1][1]
        cut = 0
        while cut < len(text) and text[cut:] not in self.begins:
            cut += 1
        key = (text[cut:], (*[(t, n - now) for t, n in ends[cut:]], (token, 0)))
        to = self.states.get(key)
        if to is None:
            to = self.states[key] = [*key, {}]
        moves[byte] = to, change
        return moves[byte]

    def count(self, piece: bytes) -> int:
        """The number of tokens of a piece, which ``counts`` then has."""
        if len(self.counts) >= self.MAX_PIECES:
            # Replaced in place: callers hold on to ``counts``.
            self.older = self.counts.copy()
            self.counts.clear()
        total = self.older.get(piece)
        if total is None:
            if len(self.states) > self.MAX_STATES:
                self.forget()
            state, total = self.start, 0
            for byte in piece:
                state, change = state[2].get(byte) or self.compile(state, byte)
                total += change
        self.counts[piece] = total
        return total


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself, or from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TokenCounter:
    """Counts like the tokenizer described by ``spec``, the text of its .json file."""

    def __init__(self, spec: str):
        read = json.loads(spec)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        special = {t["content"] for t in read["added_tokens"]}
        merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in read["model"]["merges"]]
        self.merger = Merger([raw(t) for t in read["model"]["vocab"] if t not in special], merges)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; special strings inside it are one token each."""
        parts = [self.special.split(t or "") for t in texts]
        found, owner = pieces([p for each in parts for p in each])
        of_text = np.repeat(np.arange(len(texts)), [len(each) for each in parts])
        found = found.dictionary_encode()  # each different piece is counted once
        known = self.merger.counts
        counts = np.array([known[p] if p in known else self.merger.count(p) for p in found.dictionary.to_pylist()], np.int64)
        total = np.array([len(each) - 1 for each in parts], np.int64)
        np.add.at(total, of_text[owner], counts[found.indices.to_numpy()])
        return total


def _portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts of a batch in runs of about a million characters; longer texts come alone."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size >= 1 << 20:
            yield run
            run, size = [], 0
    if run:
        yield run


@lru_cache(1)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE .json file that the Spark driver can open.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(spec.value)
        for batch in batches:
            n = pa.array(np.concatenate([np.zeros(0, np.int64), *map(count, _portions(batch.column(1)))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n], names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", "text", size).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in the 50k byte-level vocabulary, and whether they exceed 512."""
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 512)
