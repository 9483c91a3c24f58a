"""Removing lines that many documents share.

A first pass over hashes alone fills two Bloom filters: what was seen once and
what was seen again.  Their size is fixed, so they can be sent to every
executor whatever the input.  Only lines that the second filter suspects are
shuffled; there the lines themselves are compared, counted and given to one
document.  A fuller filter suspects more lines and costs more, but never
changes the result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import BLANKS, flat, written

FILTER_BITS = 28
SEGMENTS = 64
HOT_PARTS = 64
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


class SeenTwice:
    """Two Bloom filters with two bits per hash, kept as packed bytes."""

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.once = np.zeros(1 << (bits - 3), np.uint8)
        self.again = np.zeros(1 << (bits - 3), np.uint8)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        return hashes & self.mask, (hashes >> np.uint64(32)) & self.mask

    @staticmethod
    def has(bits: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        first, second = ((bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 for p in places)
        return (first & second).astype(bool)

    @staticmethod
    def put(bits: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> None:
        for p in places:
            np.bitwise_or.at(bits, p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        places = self.places(hashes)
        repeated = self.has(self.once, places) | (counts > 1)
        self.put(self.again, tuple(p[repeated] for p in places))
        self.put(self.once, places)


def repeated_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> bytes:
    """The seen-again filter over an array<long> column ``hashes`` (distinct within a row).

    Tasks fill filters of their own and pass on their non-empty segments; those of
    one segment are then merged as they arrive.
    """
    width = (1 << (bits - 3)) // SEGMENTS
    schema = "segment int, once binary, again binary"

    def pack(part: np.ndarray) -> bytes:
        return pa.compress(part.tobytes(), codec="zstd", asbytes=True)

    def unpack(part: pa.Scalar) -> np.ndarray:
        return np.frombuffer(pa.decompress(part.as_py(), width, codec="zstd", asbytes=True), np.uint8)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, some = SeenTwice(bits), False
        for batch in batches:
            found, _ = flat(batch.column(0))
            some |= len(found) > 0
            seen.add(found)
        for k in range(SEGMENTS if some else 0):
            once, again = (x[k * width:(k + 1) * width] for x in (seen.once, seen.again))
            if once.any():
                yield pa.RecordBatch.from_pylist([{"segment": k, "once": pack(once), "again": pack(again)}],
                                                 pa.schema([("segment", pa.int32()), ("once", pa.binary()),
                                                            ("again", pa.binary())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, once, again in zip(*batch.columns):
                new = [unpack(once), unpack(again)]
                old = held.get(k.as_py())
                held[k.as_py()] = new if old is None else [old[0] | new[0], old[1] | new[1] | (old[0] & new[0])]
        for k, (_, again) in held.items():
            yield pa.RecordBatch.from_pylist([{"segment": k, "again": again.tobytes()}],
                                             pa.schema([("segment", pa.int32()), ("again", pa.binary())]))

    parts = (hashes.select("hashes").mapInArrow(fill, schema).repartition(SEGMENTS, "segment")
             .mapInArrow(merge, "segment int, again binary").collect())
    again = {row["segment"]: bytes(row["again"]) for row in parts}
    return b"".join(again.get(k, bytes(width)) for k in range(SEGMENTS))


def frequent_hashes(suspects: DataFrame, share: int = 1000) -> list[int]:
    """Hashes of lines that take more than one in ``share`` of all rows, so fewer than ``share`` of them."""
    rows = suspects.count()
    counts = suspects.groupBy(F.xxhash64("line").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    return [r["hash"] for r in counts.where(F.col("n") * share > rows).select("hash").collect()]


def dedup_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 3, length: int = 20,
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in ``n_dropped``.

    Lines are compared by ``line_key``.  One whose key has at least ``length``
    characters and occurs in at least ``documents`` rows is dropped, except
    from the row with the largest ``key`` (an integer; null counts as smallest)
    that holds it, which keeps all its occurrences.  Rows that repeat a key and
    a text count as documents of their own and are treated alike.  A null or
    empty text stays as it is, and so do all other columns but one named
    ``n_dropped``.  Very frequent lines are spread over ``HOT_PARTS`` tasks.
    """
    keys = F.array_distinct(F.filter(F.transform(F.split(F.col(text), "\n", -1), line_key),
                                     lambda k: F.char_length(k) >= length))
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    lines = docs.select(number.alias("_doc"), F.xxhash64(text).alias("_text"), keys.alias("keys"))
    hashes = F.transform("keys", lambda k: F.xxhash64(k))
    sent = docs.sparkSession.sparkContext.broadcast(
        repeated_filter(lines.select(hashes.alias("hashes")), filter_bits))

    def suspected(column: pa.Array) -> pa.Array:
        found, offsets = flat(column)
        seen = SeenTwice(3)
        seen.mask = np.uint64((1 << filter_bits) - 1)
        hits = seen.has(np.frombuffer(sent.value, np.uint8), seen.places(found))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hits))

    suspects = written(
        lines.withColumn("hits", F.arrow_udf(suspected, "array<boolean>")(hashes))
        .select("_doc", "_text", F.explode(F.filter(
            F.arrays_zip("keys", "hits"), lambda z: z["hits"])).alias("line"))
        .select("_doc", "_text", F.col("line.keys").alias("line")))
    shared = (suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("_doc").alias("keeper"))
              .where(F.col("n") >= documents).drop("n"))
    hot = F.xxhash64("line").isin(frequent_hashes(suspects))
    spread = suspects.withColumn("part", F.when(hot, F.pmod(F.xxhash64("_doc", "_text"), F.lit(HOT_PARTS))).otherwise(0))
    keepers = shared.withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.when(hot, HOT_PARTS - 1).otherwise(0).cast("long"))))
    losses = (spread.join(keepers, ["line", "part"]).where(F.col("_doc") < F.col("keeper"))
              .groupBy("_doc", "_text").agg(F.collect_set("line").alias("_lost")))

    def without(texts: pa.Array, lost: pa.Array) -> pa.Array:
        rows = []
        for own, gone in zip(texts.to_pylist(), lost.to_pylist()):
            if own is None or gone is None:
                rows.append(None)
                continue
            gone, all_lines = set(gone), own.split("\n")
            kept = [x for x in all_lines if x.strip(BLANKS).translate(LOWER) not in gone]
            rows.append({"text": "\n".join(kept), "n": len(all_lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n", pa.int64())]))

    own = {c: F.col(f"_row.`{c}`") for c in docs.columns}
    new = F.arrow_udf(without, "text string, n long")(F.when(F.col("_lost").isNotNull(), own[text]), F.col("_lost"))
    rows = docs.select(F.struct("*").alias("_row"), number.alias("_doc"), F.xxhash64(text).alias("_text"))
    return rows.join(losses, ["_doc", "_text"], "left").withColumn("_new", new).select(
        *[(F.coalesce("_new.text", c) if name == text else c).alias(name) for name, c in own.items() if name != "n_dropped"],
        F.coalesce("_new.n", F.lit(0).cast("long")).alias("n_dropped"))
