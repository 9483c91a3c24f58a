"""Phrases whose words occur together more often than their parts do.

Set-oriented mining: the occurrences of all phrases of one length form a stored
relation, sorted by document and position.  Occurrences are counted by group;
those of frequent phrases are kept, and each is merged with its neighbour one
word on, which gives the relation of the next length.  For single words the
documents themselves are that relation.

A stored row holds a document's phrases in order, with a null wherever the next
one does not start at the next word of the same piece.  Whether a phrase is
frequent is looked up in bitmaps of fixed size, which may also let others
pass; they cost time and are dropped when the phrases themselves are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.llm.text import mixed, runs_of, text_blocks, utf8, written

LONGEST = 5
FREQUENT = 100
REPORTED = 2000
FILTER_BITS = 28
TEXT_PER_BLOCK = 1 << 20
PHRASES_PER_BLOCK = 1 << 18
COUNTS_HELD = 1 << 17
RELATION = "lang string, phrases array<string>"
Reader = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_AT = np.random.default_rng(12).integers(0, 1 << 64, (64, 256), dtype=np.uint64)
CUT = np.zeros(256, bool)
CUT[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~CUT
IN_WORD[[0x20, 0x09]] = False


def with_gaps(phrases: pa.Array, row: np.ndarray, gap: np.ndarray, rows: int) -> pa.Array:
    """A list of phrases per row; ``gap`` marks those that do not continue the one before, which get a null first."""
    slot = np.arange(len(phrases)) + np.cumsum(gap)
    take = np.full(len(phrases) + int(gap.sum()), -1)
    take[slot] = np.arange(len(phrases))
    counts = np.bincount(row, minlength=rows) + np.bincount(row[gap], minlength=rows)
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), phrases.take(pa.array(take, mask=take < 0)))


def words_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, from rows of (lang, text)."""
    for batch in batches:
        langs, texts = batch.columns
        for first, last in text_blocks(texts, TEXT_PER_BLOCK):
            data, ends = utf8(texts, first, last)
            words, row, starts = runs_of(data, ends, IN_WORD[data])
            if len(words):
                words = pa.StringArray.from_buffers(len(words), words.buffers()[1],
                                                    pa.py_buffer(LOWER[np.frombuffer(words.buffers()[2], np.uint8)]))
                piece = np.cumsum(CUT[data])[starts]
                gap = (np.diff(row, prepend=row[0]) == 0) & (np.diff(piece, prepend=piece[0]) != 0)
                yield pa.RecordBatch.from_arrays(
                    [langs.slice(first, last - first), with_gaps(words, row, gap, last - first)], ["lang", "phrases"])


def phrase_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Parts of a batch of the relation: languages, phrases, and where each row's phrases begin and end."""
    langs, lists = batch.columns
    offsets = lists.offsets.to_numpy().astype(np.int64)
    at = 0
    while at < len(langs):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PHRASES_PER_BLOCK, side="right")) - 1)
        end = min(end, len(langs))
        yield (langs.slice(at, end - at), lists.values.slice(offsets[at], offsets[end] - offsets[at]),
               offsets[at:end + 1] - offsets[at])
        at = end


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase of the relation occurs per language, within a task as far as memory allows."""
    held, rows = [], 0

    def summed() -> pa.Table:
        return (pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
                .select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]))

    for batch in batches:
        for langs, phrases, offsets in phrase_blocks(batch):
            names = langs.dictionary_encode()
            lang = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            for k, name in enumerate(names.dictionary.to_pylist()):
                found = pc.value_counts(pc.drop_null(phrases.filter(pa.array(lang == k))))
                phrase, n = found.flatten()
                held.append(pa.table({"lang": pa.array([name] * len(phrase), pa.string()), "phrase": phrase, "n": n}))
                rows += len(phrase)
            if rows > COUNTS_HELD:
                held = [summed()]
                rows = held[0].num_rows
                if rows > COUNTS_HELD // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
    if held:
        yield from summed().to_batches()


def bits_at(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that each hash stands for is set in a bitmap."""
    place = hashes >> np.uint64(64 - (len(known) * 8).bit_length() + 1)
    return ((known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def bitmap(hashes: DataFrame, bits: int) -> bytes:
    """A compressed bitmap of 2 ** ``bits`` bits for the column ``hash``; its size does not depend on the rows."""
    bit = F.shiftrightunsigned("hash", 64 - bits).alias("bit")
    parts = (hashes.select(bit).groupBy(F.shiftright("bit", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << 15) - 1)).alias("set")).collect())
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts:
        out[row["part"] << 12:(row["part"] + 1) << 12] = np.frombuffer(row["set"], np.uint8)
    return pa.compress(out, codec="zstd", asbytes=True)


def unpacked(packed: bytes, bits: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 1 << (bits - 3), codec="zstd"), np.uint8)


def phrase_hashes(phrases: pa.Array) -> np.ndarray:
    """A 64-bit hash of each phrase: the sum of a random number for each byte and its place."""
    if not len(phrases):
        return np.zeros(0, np.uint64)
    data, ends = utf8(phrases, 0, len(phrases))
    starts = np.append(0, ends[:-1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    further = (2 * (place // 64) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(BYTE_AT[place % 64, data] * further, starts), 3)


def hash_totals(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes and how often each occurs; sorting them is faster than looking each up."""
    hashes = np.sort(hashes)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.diff(first, append=len(hashes))


class Neighbours:
    """Frequent phrases of a block that start at adjacent words: what phrases one word longer are made of."""

    def __init__(self, phrases: pa.Array, offsets: np.ndarray, frequent: np.ndarray):
        coded = phrases.dictionary_encode()
        self.phrases = phrases
        hashes = phrase_hashes(coded.dictionary)
        often = np.append(bits_at(frequent, hashes), False)
        self.code = coded.indices.fill_null(len(hashes)).to_numpy()
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        good = often[self.code]
        self.at = np.flatnonzero(good[:-1] & good[1:] & (row[:-1] == row[1:]))
        self.row = row[self.at]
        self.hashes = mixed(hashes[self.code[self.at]] ^ mixed(hashes[self.code[self.at + 1]], 1), 2)

    def merged(self, suspected: np.ndarray, langs: pa.Array) -> pa.RecordBatch:
        """The longer phrases whose hash is suspected, as rows of the relation."""
        chosen = bits_at(suspected, self.hashes)
        at, row = self.at[chosen], self.row[chosen]
        following = self.phrases.take(pa.array(at + 1)).dictionary_encode()
        last_words = pa.array([p.rsplit(" ", 1)[-1] for p in following.dictionary.to_pylist()], pa.string())
        longer = pc.binary_join_element_wise(self.phrases.take(pa.array(at)), last_words.take(following.indices), " ")
        gap = (np.diff(at, prepend=at[:1]) > 1) & (np.diff(row, prepend=row[:1]) == 0)
        return pa.RecordBatch.from_arrays([langs, with_gaps(longer, row, gap, len(langs))], ["lang", "phrases"])


def extended(relation: DataFrame, read: Reader, often: DataFrame, frequent: int, bits: int) -> DataFrame:
    """The stored relation of phrases one word longer, made of two frequent phrases at adjacent words.

    Hashes of all such phrases are counted first, so only occurrences of
    phrases that are frequent, or share a hash with one, are written.
    """
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(phrase_hashes(column).view(np.int64))

    spark = relation.sparkSession
    known = spark.sparkContext.broadcast(bitmap(often.select(F.arrow_udf(hashed, "long")("phrase").alias("hash")), bits))

    def hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = unpacked(known.value, bits)
        for batch in read(batches):
            for _, phrases, offsets in phrase_blocks(batch):
                found, n = hash_totals(Neighbours(phrases, offsets, often).hashes)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    suspects = (relation.mapInArrow(hash_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= frequent))
    suspected = spark.sparkContext.broadcast(bitmap(suspects, bits))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, maybe = (unpacked(x.value, bits) for x in (known, suspected))
        for batch in read(batches):
            for langs, phrases, offsets in phrase_blocks(batch):
                yield Neighbours(phrases, offsets, often).merged(maybe, langs)

    longer = written(relation.mapInArrow(merged, RELATION).where(F.size("phrases") > 0))
    for sent in (known, suspected):
        sent.destroy()
    return longer


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", frequent: int = FREQUENT,
                 reported: int = REPORTED, bits: int = FILTER_BITS) -> DataFrame:
    """The ``reported`` best phrases of two to five words per language.

    A-Z count as lower case.  Phrases lie within pieces, which end at
    ``. , ; : ! ?`` and line ends.  Null texts have no words; a null language
    is the language ``und``.  Repeated rows count as often as they occur.

    ``a`` is how often a phrase occurs, at least ``frequent`` times, and ``n``
    the number of all words.  Cutting the phrase in two parts that occur ``l``
    and ``r`` times scores floor(1000 a n / (l r)); the cut that scores lowest
    counts, the first of equal ones.  A phrase that only ever occurs inside one
    longer phrase is left out.
    """
    relation = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    read, counts, total = words_in_order, [], None
    for length in range(1, LONGEST + 1):
        grouped = (relation.mapInArrow(lambda batches, read=read: counted(read(batches)), "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("f")))
        if length == 1:
            grouped = written(grouped)
            total = grouped.groupBy("lang").agg(F.sum("f").alias("n"))
        often = written(grouped.where(F.col("f") >= frequent).withColumn("words", F.lit(length)))
        counts.append(often)
        if length < LONGEST:
            relation, read = extended(relation, read, often, frequent, bits), iter
    known = counts[0]
    for more in counts[1:]:
        known = known.unionByName(more)
    return ranked(known, total, reported)


def ranked(known: DataFrame, total: DataFrame, reported: int) -> DataFrame:
    """Scores, order and choice of the phrases in ``known`` (lang, phrase, f, words)."""
    candidates = known.where(F.col("words") > 1)
    parts = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(parts, start, length), " ")

    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    lookup = known.select("lang", "phrase", "f")
    sides = (cuts.join(lookup.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
             .join(lookup.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
             .join(total, "lang"))
    # l and r are a at least, so the score is at most 1000 n and fits a long
    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div "
                   "(cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))
              .select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score"))
    inner = (candidates.where(F.col("words") > 2)
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .select("lang", part(F.col("start"), F.col("length")).alias("phrase"), F.col("f").alias("a")).distinct())
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase", "a"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
