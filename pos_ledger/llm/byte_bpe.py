"""Byte-level BPE as a transducer that is determinised while it runs.

A sequence of tokens is what BPE makes of a text exactly if no two
neighbours would have been joined across their border. So a machine that
reads bytes can follow all tokens that may be under way at once, and let a
token end only if the one before tolerates it. At every byte exactly one
token can end, and the sequence up to there follows from the ends before.
Sets of half-read tokens become states, and state changes are remembered, so
only unseen combinations cost work. A token is emitted once everything under
way agrees on it, which is never later than a few longest tokens.

Texts are first split by the vocabulary's pattern and each match is encoded
on its own. Special tokens are ordinary text. A null text counts as empty and
has no tokens.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pattern published with the 50k vocabularies; white space is Unicode's.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
    r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

#: States and split matches remembered at once (about 100 MB each), then forgotten and found anew.
STATES_REMEMBERED = 100_000
WORDS_REMEMBERED = 400_000

#: Longer matches are read in pieces of so many bytes.
PIECE = 4096

NEVER = 1 << 60
BYTES = [bytes((k,)) for k in range(256)]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    lines = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class Words(dict):
    """Ids of split matches, found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        if len(word) < 64:
            self[word] = ids
        return ids


class Transducer:
    """Encodes byte strings by the ranks of a BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.begins = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.tolerated: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT_PATTERN)
        self.split_ascii = re.compile(ASCII_PATTERN)
        self.words = Words(self.encode_word)
        self.forget()

    def forget(self) -> None:
        #: A state is a set of half-read tokens, each with the token before it (-1 at the start); the last has no byte yet.
        self.states: list[tuple[tuple[bytes, int], ...]] = [((b"", -1),)]
        self.numbers = {self.states[0]: 0}
        #: (state, byte) to (next state, token that ends), all packed into integers.
        self.moves: dict[int, int] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes a token."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            _, k = min((self.ranks.get(parts[k] + parts[k + 1], NEVER), k) for k in range(len(parts) - 1))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """What lies at a token's border while it is built: each part, and the rank of the merge that absorbs it."""
        known = self.edges.get((token, right))
        if known is None:
            part, until, known = self.token[token], NEVER, []
            while True:
                known.insert(0, (part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.halves(part)[right]
            self.edges[token, right] = known
        return known

    def fits(self, last: int, token: int) -> bool:
        """Whether BPE leaves the border between two tokens alone. Of equal merges the left one comes first."""
        if last < 0:
            return True
        known = self.tolerated.get((last, token))
        if known is None:
            left, right, i, j = self.edge(last, True), self.edge(token, False), 0, 0
            while True:
                (a, a_until), (b, b_until) = left[i], right[j]
                rank = self.ranks.get(a + b, NEVER)
                if rank < a_until and rank <= b_until:
                    known = False
                elif a_until == b_until == NEVER:
                    known = True
                if known is not None:
                    break
                i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)
            self.tolerated[last, token] = known
        return known

    def move(self, state: int, byte: int) -> int:
        """The next state and the one token that can end here."""
        following, ended = [], -1
        for begun, last in self.states[state]:
            grown = begun + BYTES[byte]
            if grown in self.begins:
                following.append((grown, last))
            if ended < 0:
                token = self.ranks.get(grown, -1)
                if token >= 0 and self.fits(last, token):
                    ended = token
        if ended < 0:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        key = (*following, (b"", ended))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        made = self.moves[state << 8 | byte] = number << 32 | ended
        return made

    def read(self, state: int, data: bytes, ends: list[int]) -> int:
        """Go on from ``state``, adding the token that ends at each byte."""
        known = self.moves.get
        for byte in data:
            step = known(state << 8 | byte)
            if step is None:
                step = self.move(state, byte)
            state = step >> 32
            ends.append(step & 0xFFFFFFFF)
        return state

    def encode_stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """Tokens of a stream of bytes; after each piece, those that no later byte can change."""
        state, ends = 0, []
        for piece in pieces:
            state = self.read(state, piece, ends)
            paths = [self.path(ends, len(ends) - len(begun)) for begun, _ in self.states[state]]
            certain = 0
            while all(len(p) > certain and p[certain] == paths[0][certain] for p in paths):
                certain += 1
            yield from paths[0][:certain]
            del ends[: sum(len(self.token[t]) for t in paths[0][:certain])]
        yield from self.path(ends, len(ends))

    def path(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to a byte, found backwards from the tokens that end at each."""
        found = []
        while at > 0:
            found.append(ends[at - 1])
            at -= len(self.token[ends[at - 1]])
        return found[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of one match of the split pattern."""
        if len(self.states) > STATES_REMEMBERED:
            self.forget()
        if len(self.words) > WORDS_REMEMBERED:
            self.words.clear()
        data = word.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            found = [whole]
        elif len(data) <= PIECE:
            self.read(0, data, ends := [])
            found = self.path(ends, len(ends))
        else:
            found = list(self.encode_stream(data[k : k + PIECE] for k in range(0, len(data), PIECE)))
        return array("i", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        split = self.split_ascii if text.isascii() else self.split
        words = split.findall(text) if len(text) < 1 << 22 else (m[0] for m in split.finditer(text))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray, piece: int = 4096) -> Iterator[str]:
        """Text of a stream of ids. A character cut in two waits for its other half; broken ones become U+FFFD."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), piece):
            yield reader.decode(b"".join(self.token[ids[start : start + piece]]))
        yield reader.decode(b"", final=True)


WORKER: dict[int, Transducer] = {}


def in_worker(ranks: dict[bytes, int]) -> Transducer:
    """The transducer of this Python worker, kept from task to task with all it has found."""
    key = hash(frozenset(ranks.items()))
    if key not in WORKER:
        WORKER.clear()
        WORKER[key] = Transducer(ranks)
    return WORKER[key]


def encode(text: Column, ranks) -> Column:
    """Token ids of each text. ``ranks`` is the broadcast vocabulary."""

    def batch(texts: pa.Array) -> pa.Array:
        made = in_worker(ranks.value)
        ids = [made.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))

    return F.arrow_udf(batch, "array<int>").asNondeterministic()(text)


def decode(ids: Column, ranks) -> Column:
    """Text of each array of token ids; null for null."""

    def batch(rows: pa.Array) -> pa.Array:
        made = in_worker(ranks.value)
        return pa.array(["".join(made.decode(r.values.to_numpy())) if r.is_valid else None for r in rows], pa.string())

    return F.arrow_udf(batch, "string").asNondeterministic()(ids)
