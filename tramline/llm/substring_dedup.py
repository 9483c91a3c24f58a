"""Removing long byte strings that already occur in an earlier document.

Every window of ``length`` bytes is named by its anchor, the smallest hash of
16 bytes inside it, so equal windows have equal anchors wherever they stand.
Neighbouring windows with one anchor form a string.  Documents are worked on
in blocks that exchange short messages:

1. Blocks send the hashes of their anchors; the answer is which ones occur in
   several documents.  Most text ends here.
2. Blocks send the distinct strings of those anchors.  Strings that meet are
   indexed by a Burrows-Wheeler transform.  Starting from single bytes, all
   intervals of suffixes that share a prefix are extended backwards by one byte
   at a time, so common prefixes come out in order of length, and the search
   stops at ``length``.  Each interval left is one window; its smallest document
   keeps it, and the answer says which windows a block loses.
3. Blocks mark the bytes of lost windows and cut them out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import mixed, row_blocks

ANCHOR = 16
BLOCK_BYTES = 4 << 20
BLOCKS_PER_BUCKET = 3
INDEX_BYTES = 1 << 18
NO_ID = np.iinfo(np.int64).max
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64), 21)
_PLACE = mixed(np.arange(1, 4097, dtype=np.uint64), 22) | np.uint64(1)


def packed(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), kind)


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions start, start + 1, ... of each range one after the other, and where each range begins."""
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - begins, sizes), begins


def string_names(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each string of bytes, some strings at a time; every place has a factor of its own."""
    names = np.zeros(len(starts), np.uint64)
    page = mixed(np.arange(sizes.max(initial=0) // 4096 + 1, dtype=np.uint64), 27) | np.uint64(1)
    for first, last in row_blocks(np.append(0, np.cumsum(sizes))):
        at, begins = spread(starts[first:last], sizes[first:last])
        place = np.arange(len(at)) - np.repeat(begins, sizes[first:last])
        names[first:last] = np.add.reduceat(
            _BYTE[text[at]] * _PLACE[place % 4096] * page[place // 4096], begins)
    return names


@dataclass
class Strings:
    """Runs of windows with one anchor: first window, number of windows, row and anchor of each."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    anchor: np.ndarray

    @staticmethod
    def of(text: np.ndarray, row: np.ndarray, length: int) -> Strings:
        n = len(text) - length + 1
        if n < 1:
            return Strings(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
        hashes, size = _BYTE[text], 1
        while size < ANCHOR:
            hashes = hashes[:-size] * _PLACE[size] + hashes[size:]
            size *= 2
        least, size, width = mixed(hashes, 23), 1, length - ANCHOR + 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:n], least[width - size:width - size + n])
        inside = row[:n] == row[length - 1:]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:n] != row[:n - 1]) | ~inside[:-1]
        edges = np.flatnonzero(new | ~inside)
        sizes = np.diff(np.append(edges, n))
        kept = inside[edges]
        return Strings(edges[kept], sizes[kept], row[edges[kept]], least[edges[kept]])

    def take(self, which: np.ndarray) -> Strings:
        return Strings(self.start[which], self.windows[which], self.row[which], self.anchor[which])


class Block:
    """Some documents in order of id, with the anchors and strings they exchange with the buckets."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        table = table.sort_by([("_doc", "ascending"), ("bytes", "ascending")])
        self.keys, self.length, self.buckets = table["_key"], length, buckets
        self.number = table["_doc"].to_numpy()
        texts = table["bytes"].to_pylist()
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.strings = Strings.of(self.text, np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes), length)
        docs = np.searchsorted(self.number, self.number)[self.strings.row]
        order = np.lexsort((docs, self.strings.anchor))
        anchor, doc = self.strings.anchor[order], docs[order]
        first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]) != 0)
        self.anchors = anchor[first]
        self.several = (np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)) if len(first) else first > 0
        self.home = self.bucket(self.anchors)

    def bucket(self, anchors: np.ndarray) -> np.ndarray:
        return (mixed(anchors, 24) % np.uint64(self.buckets)).astype(np.int64)

    def anchor_hashes(self, bucket: int) -> np.ndarray:
        """48 bits of each anchor that belongs to the bucket."""
        return np.ascontiguousarray(mixed(self.anchors[self.home == bucket], 25).view(np.uint8).reshape(-1, 8)[:, :6])

    def choose(self, answers: dict[int, bytes]) -> None:
        """Keep the distinct strings whose anchors several documents have."""
        for bucket, bits in answers.items():
            here = np.flatnonzero(self.home == bucket)
            self.several[here] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(here)).astype(bool)
        self.strings = self.strings.take(self.several[np.searchsorted(self.anchors, self.strings.anchor)])
        names = string_names(self.text, self.strings.start, self.strings.windows + self.length - 1)
        _, first, self.same = np.unique(names ^ mixed(self.strings.anchor, 26), return_index=True, return_inverse=True)
        self.distinct = self.strings.take(first)
        self.owner = self.number[self.distinct.row]
        self.distinct_home = self.bucket(self.distinct.anchor)

    def string_message(self, bucket: int) -> dict[str, bytes]:
        here = self.distinct_home == bucket
        strings = self.distinct.take(here)
        at, _ = spread(strings.start, strings.windows + self.length - 1)
        return {"owners": packed(self.owner[here]), "anchors": packed(strings.anchor),
                "windows": packed(strings.windows.astype(np.int32)), "text": packed(self.text[at])}

    def lost_bytes(self, answers: dict[int, bytes]) -> np.ndarray:
        """Which bytes are covered by a window that a smaller document holds too."""
        lost = np.zeros(self.distinct.windows.sum(), bool)
        begins = np.cumsum(self.distinct.windows) - self.distinct.windows
        for bucket, bits in answers.items():
            here = self.distinct_home == bucket
            at, _ = spread(begins[here], self.distinct.windows[here])
            lost[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
        later = self.number[self.strings.row] > self.owner[self.same]
        source, _ = spread(begins[self.same], self.strings.windows)
        window, _ = spread(self.strings.start, self.strings.windows)
        window = window[lost[source] | np.repeat(later, self.strings.windows)]
        change = np.zeros(len(self.text) + 1, np.int32)
        change[window] += 1
        change[window + self.length] -= 1
        return np.cumsum(change[:-1]) > 0


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``length`` symbols."""
    name, size = text.astype(np.int64), 1
    while size < 4:
        name = name * (257 ** size) + np.append(name[size:], np.zeros(size, np.int64))
        size *= 2
    while True:
        _, name = np.unique(name, return_inverse=True)
        if size >= length or name.max() == len(name) - 1:
            return np.argsort(name, kind="stable")
        name = name * len(name) + np.append(name[size:], np.zeros(min(size, len(name)), np.int64))[:len(name)]
        size *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` differs from the one before within ``length`` symbols.

    ``text`` read just before each suffix is the Burrows-Wheeler transform;
    ``following`` inverts its last-to-first step.  In each round all intervals of one
    prefix length are extended backwards at once: a border appears between two
    suffixes with one first symbol when a border lay between what follows it.
    Only suffixes without a border yet are looked at again.
    """
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    following = place[(order + 1) % len(order)]
    first = text[order]
    border = np.append(True, first[1:] != first[:-1])
    left = np.flatnonzero(~border)
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)
        new = interval[following[left]] != interval[following[left - 1]]
        if not len(left):
            break
        border[left[new]] = True
        left = left[~new]
    return border


def window_owners(text: np.ndarray, windows: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """The smallest document that holds each window of the given strings."""
    sizes = windows + length
    at, begins = spread(np.cumsum(sizes) - sizes, sizes - 1)
    symbols = np.zeros(sizes.sum(), np.int32)
    symbols[at] = text.astype(np.int32) + 1
    starts, _ = spread(np.cumsum(sizes) - sizes, windows)
    holder = np.full(len(symbols), NO_ID)
    holder[starts] = np.repeat(owners, windows)
    order = suffix_order(symbols, length)
    border = common_prefixes(symbols, order, length)
    least = np.minimum.reduceat(holder[order], np.flatnonzero(border))
    found = np.empty(len(symbols), np.int64)
    found[order] = least[np.cumsum(border) - 1]
    return found[starts]


def answer_anchors(table: pa.Table) -> pa.Table:
    """For each block, one bit per anchor: whether another block has it as well."""
    parts = [unpacked(x.as_py(), np.uint8).reshape(-1, 6) for x in table["anchors"]]
    sizes = [len(p) for p in parts]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :6] = np.concatenate(parts)
    _, which, counts = np.unique(wide.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    bits = np.split(counts[which] > 1, np.cumsum(sizes)[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([1] * len(bits), pa.int32()),
                     "bits": [np.packbits(b).tobytes() for b in bits]})


def answer_strings(table: pa.Table, length: int) -> pa.Table:
    """For each block, one bit per window of its strings: whether a smaller document has it.

    A string that is alone with its anchor shares no window with another
    string.  The others are indexed together, some anchors at a time.
    """
    owners, anchors, windows, text = (
        [unpacked(x.as_py(), kind) for x in table[name]]
        for name, kind in (("owners", np.int64), ("anchors", np.uint64), ("windows", np.int32), ("text", np.uint8)))
    rows = [len(o) for o in owners]
    owner, anchor, count, text = (np.concatenate(x) for x in (owners, anchors, windows, text))
    count = count.astype(np.int64)
    sizes = count + length - 1
    starts = np.cumsum(sizes) - sizes
    names = string_names(text, starts, sizes)
    order = np.lexsort((owner, names, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (names[order][1:] != names[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    distinct = order[new]
    begins = np.cumsum(count[distinct]) - count[distinct]
    holder = np.repeat(owner[distinct], count[distinct])
    _, group, members = np.unique(anchor[distinct], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(members[group] > 1)
    volume = np.cumsum(sizes[distinct[shared]])
    at = 0
    while at < len(shared):
        end = int(np.searchsorted(volume, (volume[at - 1] if at else 0) + INDEX_BYTES, side="right"))
        end = max(end, at + 1)
        while end < len(shared) and group[shared[end]] == group[shared[end - 1]]:
            end += 1
        some = distinct[shared[at:end]]
        where, _ = spread(starts[some], sizes[some])
        into, _ = spread(begins[shared[at:end]], count[some])
        holder[into] = window_owners(text[where], count[some], owner[some], length)
        at = end
    source, _ = spread(begins[same], count)
    lost = holder[source] < np.repeat(owner, count)
    cuts = np.cumsum([count[a:a + n].sum() for a, n in zip(np.cumsum(rows) - rows, rows)])[:-1]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "step": pa.array([2] * len(rows), pa.int32()),
                     "bits": [np.packbits(b).tobytes() for b in np.split(lost, cuts)]})


def cut_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the other bytes).

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts in a document with a smaller ``key`` (an integer), judged on the
    texts as given.  Rows that repeat a key are parts of one document and do
    not remove each other's text; documents without a key come last and are one
    document too.  A null text is empty.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("_key"), F.coalesce(F.col(key).cast("long"), F.lit(int(NO_ID) - 1)).alias("_doc"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes"))
    total = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    buckets = -(-blocks // BLOCKS_PER_BUCKET)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("_doc", "bytes"), F.lit(blocks))).repartition(
        min(blocks, 20_000), "block")
    messages = "bucket long, block long, "
    by_step = lambda answers, step: {b: bits for b, s, bits in zip(
        *(answers[c].to_pylist() for c in ("bucket", "step", "bits"))) if s == step}

    def send_anchors(table: pa.Table) -> pa.Table:
        own = Block(table, length, buckets)
        return pa.table({"bucket": np.arange(buckets), "block": np.full(buckets, table["block"][0].as_py()),
                         "anchors": [packed(own.anchor_hashes(b)) for b in range(buckets)]})

    def send_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(table, length, buckets)
        own.choose(by_step(answers, 1))
        sent = [own.string_message(b) for b in range(buckets)]
        return pa.table({"bucket": np.arange(buckets), "block": np.full(buckets, table["block"][0].as_py())}
                        | {name: [m[name] for m in sent] for name in ("owners", "anchors", "windows", "text")})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(table, length, buckets)
        own.choose(by_step(answers, 1))
        lost = own.lost_bytes(by_step(answers, 2))
        spans, kept, at = [], [], 0
        for size in own.sizes:
            gone = lost[at:at + size]
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(edge[::2], edge[1::2])])
            kept.append(own.text[at:at + size][~gone].tobytes())
            at += size
        return pa.table({
            key: own.keys, "n_bytes": own.sizes, "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))})

    answer = "block long, bucket long, step int, bits binary"
    known = rows.groupBy("block").applyInArrow(send_anchors, messages + "anchors binary").groupBy(
        "bucket").applyInArrow(answer_anchors, answer)
    judged = rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        send_strings, messages + "owners binary, anchors binary, windows binary, text binary").groupBy(
        "bucket").applyInArrow(lambda table: answer_strings(table, length), answer)
    return rows.groupBy("block").cogroup(known.unionByName(judged).groupBy("block")).applyInArrow(
        cut, f"`{key}` long, n_bytes long, kept binary, removed array<struct<start:long,length:long>>")
