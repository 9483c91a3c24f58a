"""Byte-level BPE by a transducer that is built while it runs.

Applying merges in rank order is a left-to-right relation: for every prefix of
a piece exactly one vocabulary entry can end its encoding, namely the one that
stays next to the entry before it when both are merged from scratch.  A state
therefore only holds the places where a longer entry may still begin, each
with the entry before it.  Every state passed names the entry that ends there,
and the ids of a piece are read from these, last one first, which takes one
reference for each byte of the piece.  States and their transitions are worked
out when a text first needs them and reused.

Decoding is a stream: ids become bytes, and an incremental UTF-8 decoder
holds back the bytes of a character that is not complete yet.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
STATES_KEPT = 200_000
BORDERS_KEPT = 400_000
STEPS_KEPT = 200_000
PIECES_KEPT = 500_000
DECODE_IDS = 65_536
BYTES = [bytes([value]) for value in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file: one base64 entry and its id per line."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, content.splitlines()) if entry}


class Ending(dict):
    """What the bytes read may end with of an unfinished entry, longest first and the empty part last.

    It leads from each next byte to the ``Ending`` after it, the places whose
    parts become entries, with their ranks, and the places that go on.  Filled in
    on first use and shared by all states that end so.
    """

    __slots__ = ("parts", "transducer")

    def __init__(self, parts: tuple[bytes, ...], transducer: Transducer):
        self.parts, self.transducer = parts, transducer

    def __missing__(self, byte: int) -> tuple[Ending, list[tuple[int, int]], list[int]]:
        self[byte] = step = self.transducer.lengthen(self.parts, BYTES[byte])
        return step


class State(dict):
    """The states that follow, by byte, filled in on first use.

    ``before`` names, for each part of ``ending``, the entry before it (-1: none).
    The last part is empty, so its entry is the one that ends the bytes read.
    """

    __slots__ = ("before", "ending", "transducer")

    def __init__(self, ending: Ending, before: tuple[int, ...], transducer: Transducer):
        self.ending, self.before, self.transducer = ending, before, transducer

    def __missing__(self, byte: int) -> State:
        self[byte] = after = self.transducer.follow(self, byte)
        return after


class Transducer:
    """Encodes pieces of text with the merges that a vocabulary's ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        self.lengths = {rank: len(entry) for entry, rank in ranks.items()}
        self.beginnings = {entry[:n] for entry in ranks for n in range(1, len(entry))}
        self.edges: dict[int, dict[bytes, list[tuple[bytes, int]]]] = {0: {}, -1: {}}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first, and what is known of borders; they are worked out again on demand."""
        self.states: dict[tuple, State] = {}
        self.borders: dict[int, bool] = {}
        self.endings: dict[bytes, Ending] = {}
        self.steps = 0
        self.start = State(Ending((b"",), self), (-1,), self)

    def merged(self, text: bytes, below: int | None = None) -> list[bytes]:
        """``text`` merged from single bytes, lowest rank first, by ranks under ``below``."""
        top = len(self.ranks) if below is None else below
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], top), i) for i in range(len(parts) - 1))
            if rank >= top:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, entry: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of ``entry`` (0 left, -1 right) while it is merged, largest first.

        Each part comes with the rank of the merge that uses it up.
        """
        known = self.edges[side]
        if entry not in known:
            parts, found, used = [entry], [], len(self.ranks)
            while True:
                found.append((parts[side], used))
                if len(parts[side]) == 1:
                    break
                used = self.ranks[parts[side]]
                parts = self.merged(parts[side], used)
            known[entry] = found
        return known[entry]

    def stays(self, before: bytes, entry: bytes) -> bool:
        """Whether ``entry`` can follow ``before`` without a merge across their border.

        Ranks only rise while a text is merged, so a border merge happens
        exactly when its rank comes before those that use up its two halves;
        of equal ranks the left one goes first.
        """
        if not before:
            return True
        rank, none = self.ranks.get, len(self.ranks)
        for left, left_used in self.edge(before, -1):
            for right, right_used in self.edge(entry, 0):
                across = rank(left + right, none)
                if across < left_used and across <= right_used and across < none:
                    return False
        return True

    def last_entry(self, before: tuple[int, ...], entries: list[tuple[int, int]]) -> int:
        """The longest of ``entries`` (place and rank) that stays next to the entry before its place."""
        for place, rank in entries:
            border = before[place] << 32 | rank
            stays = self.borders.get(border)
            if stays is None:
                stays = self.borders[border] = self.stays(self.entries.get(before[place], b""), self.entries[rank])
            if stays:
                return rank
        raise ValueError("the vocabulary has no entry for a byte")

    def lengthen(self, parts: tuple[bytes, ...], byte: bytes) -> tuple[Ending, list[tuple[int, int]], list[int]]:
        """One step of an ``Ending``."""
        longer = [part + byte for part in parts]
        entries = [(place, self.ranks[part]) for place, part in enumerate(longer) if part in self.ranks]
        going = [place for place, part in enumerate(longer) if part in self.beginnings]
        self.steps += 1
        # shorter parts are ends of the longest, which therefore stands for all of them
        parts = *[longer[place] for place in going], b""
        after = self.endings.get(parts[0])
        if after is None:
            after = self.endings[parts[0]] = Ending(parts, self)
        return after, entries, going

    def follow(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        before = state.before
        ending, entries, going = state.ending[byte]
        before = *[before[place] for place in going], self.last_entry(before, entries)
        key = ending.parts[0], before
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(ending, before, self)
        return after

    def encode(self, piece: bytes) -> list[int]:
        """The ids of a piece of at least one byte.

        The entry that ends the piece tells where the one before it ends, and so on.
        """
        if len(self.states) > STATES_KEPT or len(self.borders) > BORDERS_KEPT or self.steps > STEPS_KEPT:
            self.forget()
        state = self.start
        passed = [state := state[byte] for byte in piece[:-1]]
        rank = self.last_entry(state.before, state.ending[piece[-1]][1])
        ids, end = [rank], len(piece) - self.lengths[rank]
        while end:
            rank = passed[end - 1].before[-1]
            ids.append(rank)
            end -= self.lengths[rank]
        ids.reverse()
        return ids


class Pieces(dict):
    """The ids of pieces met before, as the bytes of 32-bit integers."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """Texts to ids and back with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.entries = self.transducer.entries
        self.pieces = Pieces(self.transducer)

    def encode(self, text: str) -> np.ndarray:
        if len(self.pieces) > PIECES_KEPT:
            self.pieces.clear()
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), np.int32)

    def decode_stream(self, batches: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text as soon as its characters are complete; broken bytes become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in batches:
            yield decoder.decode(b"".join(map(self.entries.__getitem__, ids)))
        yield decoder.decode(b"", True)


_coders: dict[str, ByteBpe] = {}


def coder_for(content: bytes, pattern: str) -> ByteBpe:
    """The coder of this process for a rank file; states outlive a batch of rows."""
    key = hashlib.sha1(content + pattern.encode()).hexdigest()
    if key not in _coders:
        _coders[key] = ByteBpe(parse_ranks(content), pattern)
    return _coders[key]


class BpeColumns:
    """Encodes and decodes DataFrame columns with the vocabulary in ``ranks_path``.

    The file is read where the job is submitted and sent to the executors
    once; its size does not depend on the data.  A null or empty text has no
    ids, and null or empty ids decode to an empty text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as f:
            sent = spark.sparkContext.broadcast(f.read())

        def encode(texts: pa.Array) -> pa.Array:
            coder = coder_for(sent.value, pattern)
            rows = [coder.encode(t.as_py() or "") for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                            np.concatenate(rows) if rows else np.array([], np.int32))

        def decode(ids: pa.Array) -> pa.Array:
            coder = coder_for(sent.value, pattern)
            texts = []
            for row in ids:
                own = row.values.to_numpy().tolist() if row.is_valid else []
                texts.append("".join(coder.decode_stream(
                    own[i:i + DECODE_IDS] for i in range(0, len(own), DECODE_IDS))))
            return pa.array(texts, pa.string())

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with an array column ``ids`` that encodes ``text`` without special tokens.

    A column already named ``ids`` is replaced.  Repeated rows stay.
    """
    return docs.withColumn(ids, BpeColumns(docs.sparkSession, ranks_path).encode(F.col(f"`{text}`")))
