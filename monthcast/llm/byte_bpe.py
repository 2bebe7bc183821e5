"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

Greedy merging by rank has a local structure: a sequence of tokens is the
encoding of its bytes exactly when every two neighbours are the encoding of
theirs.  Reading bytes from left to right, each position therefore has one
last token, which the transducer puts out with each byte.  A state is the set
of positions that a longer token may still start from, each with the bytes
read since and its last token; it is built, with its transitions, when a text
first needs it.  Following last tokens back from the open positions, the ways
soon meet, and everything before is settled.  So output lags by a few tokens
at most, and a word of any length is encoded in constant memory.  The new words
of a batch are read side by side, so that those in the same state move together.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.llm.common import kept_in_worker, text_blocks
from monthcast.operators.forecast import ship_package_with_tasks

# How texts are split before merging: contractions, words, numbers, other
# marks (each with one leading space) and white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NEVER = 1 << 60
TOKENS = 1 << 24  # more than any vocabulary has
NONE = TOKENS - 1  # the last token where nothing was read yet
LONG = 64  # bytes from which a piece is read on its own
FEW = 4  # up to so many tokens that may still follow, positions are told apart by those alone


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BpeTransducer:
    """Bytes in, token ids out, for one vocabulary.

    ``limit`` bounds the states kept; beyond it they are forgotten and built
    again when needed, which changes no result.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 150_000):
        self.ranks, self.limit = ranks, limit
        self.tokens = {i: token for token, i in ranks.items()}
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        # All beginnings of tokens as a tree: from node * 256 + byte to the longer node.
        self.longer: dict[int, int] = {}
        # ``below`` has the longer tokens of a node, or the first FEW + 1 of them.
        self.token, self.depth, self.below = [None], [0], [()]
        for token, i in ranks.items():
            self.length[i] = len(token)
            node = 0
            for byte in token:
                if len(self.below[node]) <= FEW:
                    self.below[node] += (i,)
                following = self.longer.setdefault(node << 8 | byte, len(self.token))
                if following == len(self.token):
                    self.token.append(None)
                    self.depth.append(self.depth[node] + 1)
                    self.below.append(())
                node = following
            self.token[node] = i
        self.parts: dict[int, dict] = {0: {}, -1: {}}
        self._forget()

    def _forget(self) -> None:
        # A state: for each open position the node of the bytes read since,
        # times TOKENS, plus its last token.  The newest position comes last.
        start = (NONE,)
        self.states, self.numbers = [start], {start: 0}
        self.edges: dict[int, int] = {}  # from state * 256 + byte to state * TOKENS + last token
        self.alike: dict[int, int | None] = {}  # from an open position to the one that stands for it
        self.first_alike: dict[tuple, int] = {}

    def merge(self, piece: bytes, below: int = NEVER) -> list[int]:
        """Plain merging, lowest rank first, by ranks under ``below``."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _edge_parts(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts at the left (0) or right (-1) edge while ``token`` is merged.

        Each comes with the rank of the merge that ends it; the whole token
        is never ended.
        """
        parts = self.parts[side].get(token)
        if parts is None:
            text = self.tokens[token]
            parts = [(text, NEVER)]
            if len(text) > 1:
                part = self.merge(text, token)[side]
                parts += [(p, token if p == self.tokens[part] else end)
                          for p, end in self._edge_parts(part, side)]
            self.parts[side][token] = parts
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are side by side.

        They do not if some part at the end of the one and some part at the
        start of the other merge before either is used up; of equal ranks
        the left merge comes first.
        """
        if left == NONE:
            return True
        rank = self.ranks.get
        ends = self.parts[-1].get(left) or self._edge_parts(left, -1)
        starts = self.parts[0].get(right) or self._edge_parts(right, 0)
        for a, a_end in ends:
            for b, b_end in starts:
                both = rank(a + b)
                if both is not None and both < a_end and both <= b_end:
                    return False
        return True

    def _stand_in(self, position: int) -> int | None:
        """The first position after which the same tokens can follow; None if none can."""
        node, last = divmod(position, TOKENS)
        below = self.below[node]
        if len(below) > FEW:
            return position
        fits = tuple([self._fit(last, token) for token in below])
        return self.first_alike.setdefault((node, fits), position) if any(fits) else None

    def _edge(self, state: int, byte: int) -> int:
        """Build the transition: the next state and the last token there."""
        open_positions, newest = [], None
        for position in self.states[state]:
            last = position % TOKENS
            node = self.longer.get(position // TOKENS << 8 | byte)
            if node is not None:
                if newest is None and (token := self.token[node]) is not None and self._fit(last, token):
                    newest = token
                position = node * TOKENS + last
                if position not in self.alike:
                    self.alike[position] = self._stand_in(position)
                if (position := self.alike[position]) is not None:
                    open_positions.append(position)
        following = (*open_positions, newest)
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        edge = self.edges[state << 8 | byte] = number * TOKENS + newest
        return edge

    def _back(self, last: list[int], end: int) -> list[int]:
        """The tokens up to position ``end``, from the last token at each position."""
        out = []
        while end:
            token = last[end - 1] % TOKENS
            out.append(token)
            end -= len(self.tokens[token])
        return out[::-1]

    def _settled(self, state: int, last: list[int]) -> int:
        """The position where the ways back from all open positions meet."""
        ways = {len(last) - self.depth[position // TOKENS] for position in self.states[state]}
        while len(ways) > 1:
            end = max(ways)
            ways.remove(end)
            ways.add(end - len(self.tokens[last[end - 1] % TOKENS]))
        return ways.pop()

    def encode(self, piece: bytes, block: int = 4096) -> list[int]:
        if len(self.states) > self.limit:
            self._forget()
        state, out, last, edges = 0, [], [], self.edges
        for start in range(0, len(piece), block):
            if start:
                settled = self._settled(state, last)
                out += self._back(last, settled)
                del last[:settled]
            for byte in piece[start:start + block]:
                edge = edges.get(state << 8 | byte) or self._edge(state, byte)
                last.append(edge)
                state = edge // TOKENS
        return out + self._back(last, len(last))

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as bytes of an int32 array; pieces are read side by side."""
        if len(self.states) > self.limit:
            self._forget()
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-size, kind="stable")
        order = order[np.searchsorted(-size[order], -LONG):]  # longer ones follow below
        size, n = size[order], len(order)
        text = np.frombuffer(b"".join([pieces[i] for i in order.tolist()]), np.uint8)
        first = np.cumsum(size) - size
        longest = int(size[0]) if n else 0
        state, last = np.zeros(n, np.int64), np.zeros((longest, n), np.int32)
        for at in range(longest):
            some = np.searchsorted(-size, -at)  # the pieces that have this byte
            steps, place = np.unique(state[:some] << 8 | text[first[:some] + at], return_inverse=True)
            steps = steps.tolist()
            edges = list(map(self.edges.get, steps))
            if None in edges:
                edges = [self._edge(step >> 8, step & 255) if edge is None else edge for step, edge in zip(steps, edges)]
            state[:some], last[at, :some] = np.divmod(np.array(edges, np.int64)[place], TOKENS)
        ids = np.full((n, longest), -1, np.int32)  # each where its token begins
        piece, end = np.flatnonzero(size), size[size > 0]
        while len(piece):
            token = last[end - 1, piece]
            end = end - self.length[token]
            ids[piece, end] = token
            piece, end = piece[end > 0], end[end > 0]
        used = ids >= 0
        packed, stop = ids[used].tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
        out = [b""] * len(pieces)
        for i, a, b in zip(order.tolist(), [0, *stop], stop):
            out[i] = packed[a:b]
        for i, piece in enumerate(pieces):
            if len(piece) > LONG:
                out[i] = array("i", self.encode(piece)).tobytes()
        return out


class TextEncoder:
    """Encode whole texts, remembering the ids of recent words.

    A single space between two other characters always starts a new piece of
    the split, so texts are cut there first and the parts looked up.  New parts
    are split into their pieces, and the new pieces of all texts are encoded
    together.  When the newer half of the parts is full the older half is
    dropped, so frequent ones stay.  ``limit`` bounds the characters of a
    half; a part counts 32 more.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 5_000_000):
        self.transducer, self.limit = BpeTransducer(ranks), limit
        self.split = regex.compile(SPLIT)
        self.cut = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
        self.newer: dict[str, bytes] = {}  # ids of a part with the space before it
        self.older: dict[str, bytes] = {}
        self.used = 0

    def _learn(self, parts: set[str], beginnings: set[str]) -> dict[str, bytes]:
        """Remember the ids of new ``parts``; returns those of ``beginnings``, which have no space before them."""
        known = {part: self.older[part] for part in parts if part in self.older}
        new = [part for part in parts if part not in known]
        self.used += sum(map(len, parts)) + 32 * len(parts)
        pieces = [[" " + part] if part.isalpha() else self.split.findall(" " + part) for part in new]
        pieces += map(self.split.findall, beginnings)
        distinct = list(set(chain.from_iterable(pieces)))
        ids = dict(zip(distinct, self.transducer.encode_all([piece.encode() for piece in distinct])))
        found = [ids[some[0]] if len(some) == 1 else b"".join([ids[piece] for piece in some]) for some in pieces]
        self.newer.update(known)
        self.newer.update(zip(new, found))
        return dict(zip(beginnings, found[len(new):]))

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null and empty texts have none."""
        if self.used > self.limit:
            self.older, self.newer, self.used = self.newer, {}, 0
        cut, distinct = [], set()
        for text in texts:
            parts = (text or "").split(" ")
            new = set(parts[1:]).difference(self.newer)
            if any(not part or part[0].isspace() for part in new):
                parts = self.cut.split(text)  # blanks after a space
                new = set(parts[1:]).difference(self.newer)
            distinct |= new
            cut.append(parts)
        begin = self._learn(distinct, {parts[0] for parts in cut})
        ids = self.newer.__getitem__
        return [np.frombuffer(begin[parts[0]] + b"".join(map(ids, parts[1:])), np.int32) for parts in cut]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


class StreamDecoder:
    """Token ids in, text out, as soon as its characters are complete.

    The incremental UTF-8 state keeps the bytes of a character that a token
    cut through until the next token brings the rest.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens

    def decode(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.tokens.__getitem__, ids[start:start + step])))
        yield state.decode(b"", True)


def small_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Batches of about a million characters, so that results stay small beside the input."""
    for texts in batches:
        for start, end in text_blocks(texts):
            yield texts.iloc[start:end]


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids (array<int>) of the whole text; null and empty texts have none.

    ``rank_file`` is read where the job is defined and sent with the tasks.
    """
    ship_package_with_tasks()
    with open(rank_file, "rb") as file:
        lines = file.read()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept_in_worker(("encoder", lines), lambda: TextEncoder(parse_ranks(lines)))
        for texts in small_batches(batches):
            yield pd.Series(encoder.encode_all(texts), dtype=object)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The text of an array of token ids."""
    ship_package_with_tasks()
    with open(rank_file, "rb") as file:
        lines = file.read()

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = kept_in_worker(("decoder", lines), lambda: StreamDecoder(
            {i: token for token, i in parse_ranks(lines).items()}))
        for rows in batches:
            yield pd.Series(["".join(decoder.decode([] if r is None else r.tolist())) for r in rows], dtype=object)

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decode, "string")(ids)


def encode_and_decode(text: Column, rank_file: str) -> Column:
    """Token ids of the whole text and the text they decode to, as a struct ``ids, decoded``.

    Both steps share a worker and its tables, and the ids travel once.
    """
    ship_package_with_tasks()
    with open(rank_file, "rb") as file:
        lines = file.read()

    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(("encoder", lines), lambda: TextEncoder(parse_ranks(lines)))
        decoder = StreamDecoder(encoder.transducer.tokens)
        for texts in small_batches(batches):
            ids = encoder.encode_all(texts)
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(["".join(decoder.decode(i.tolist())) for i in ids], dtype=object)})

    round_trip.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(round_trip, "ids array<int>, decoded string")(text)
