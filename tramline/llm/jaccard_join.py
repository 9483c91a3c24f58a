"""Near-duplicate texts: all pairs whose word 5-grams overlap by a Jaccard similarity of 0.8 or more.

Chosen-path join: every set samples, by a hash that all sets share, about one
of its grams and so walks down a tree of paths.  Similar sets share most
grams and therefore, with a known probability, a path.  Where many sets meet
on a path they are split again by a further sampled gram; small buckets are
compared directly.  Independent runs are repeated until a similar pair meets
at least once with the target recall.

Buckets only suggest who may belong together, from short signatures.  The sets
of such candidates are then brought together and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import flat, mixed, row_blocks, word_hashes, written

GRAM_WORDS = 5
DEPTH = 3
SMALL_BUCKET = 200
SIGNATURE = 32
SETTLED, SUGGESTED = 0.7, 0.5
BLOCK_SETS = 1000


def gram_sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams (40-bit hashes, ascending) of each row and their rows, which are ascending too.

    A text shorter than one gram has a single gram made of all its words.
    """
    sizes, rows = np.diff(offsets), len(offsets) - 1
    row = np.repeat(np.arange(rows), sizes)
    own = np.append(values.view(np.uint64), np.zeros(GRAM_WORDS, np.uint64))
    last = np.repeat(offsets[1:], sizes)
    at, gram = np.arange(len(row)), np.zeros(len(row), np.uint64)
    for k in range(GRAM_WORDS):
        gram = mixed(gram ^ np.where(at + k < last, own[at + k], np.uint64(0)), k)
    whole = (at + GRAM_WORDS <= last) | ((sizes[row] < GRAM_WORDS) & (at == offsets[row]))
    keys = np.unique((row[whole].astype(np.uint64) << np.uint64(40)) | (gram[whole] >> np.uint64(24)))
    return keys & np.uint64((1 << 40) - 1), (keys >> np.uint64(40)).astype(np.int64)


def runs_for(recall: float, similarity: float) -> tuple[float, int]:
    """How many grams to sample per step on average, and the number of runs for the recall.

    Of two sets with similarity s, the larger shares at least the part s of its
    grams, and exactly that if it contains the other.  Sampling 1 / s therefore
    gives one shared gram per step on average, or more.
    """
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-meet)
    return 1 / similarity, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def sketches(hashes: Column, sample: float, runs: int) -> Column:
    """Per text: the key of its gram set, its sampled paths level by level, and its signature."""
    def sketch(column: pa.Array) -> pa.Array:
        values, offsets = flat(column)
        out: list[dict | None] = [None] * (len(offsets) - 1)
        for first, last in row_blocks(offsets, 1 << 19):
            gram, row = gram_sets(values[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            if not len(gram):
                continue
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            there, counts = row[starts], np.diff(np.append(starts, len(row)))
            keys = np.add.reduceat(mixed(gram, 99), starts).view(np.int64)
            signs = np.stack([mixed(np.minimum.reduceat(mixed(gram, 100 + k), starts), 7) >> np.uint64(48)
                              for k in range(SIGNATURE)], axis=1).astype(np.uint16)
            most = np.minimum(1.0, sample / counts) * (2.0 ** 64 - 2048)
            for k, r in enumerate(there):
                own = gram[starts[k]:starts[k] + counts[k]]
                out[first + r] = {"set": int(keys[k]), "size": int(counts[k]), "signature": signs[k].tobytes(),
                                  "paths": sampled_paths(own, np.uint64(most[k]), roots).tolist()}
        return pa.array(out, pa.struct([("set", pa.int64()), ("size", pa.int32()), ("signature", pa.binary()),
                                        ("paths", pa.list_(pa.list_(pa.int64())))]))

    roots = mixed(np.arange(1, runs + 1, dtype=np.uint64), 1)
    return F.arrow_udf(sketch, "set long, size int, signature binary, paths array<array<long>>")(hashes)


def sampled_paths(grams: np.ndarray, most: np.uint64, roots: np.ndarray) -> np.ndarray:
    """Every path of a set: a line per path with a column per level; 0 where nothing was sampled."""
    ends, steps = roots, []
    for level in range(DEPTH):
        ways = mixed(ends[:, None] ^ grams[None, :], 3)
        parent, gram = np.nonzero((ways < most) & (ends != 0)[:, None])
        if level:
            ended = np.setdiff1d(np.arange(len(ends)), parent)
            parent, reached = np.append(parent, ended), np.append(mixed(ways[parent, gram], 5), np.zeros(len(ended), np.uint64))
        else:
            reached = mixed(ways[parent, gram], 5)
        steps = [s[parent] for s in steps] + [reached]
        ends = reached
    return np.stack(steps, axis=1).view(np.int64)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that each hold one value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(start, end - start)
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def buckets(rows: DataFrame, level: int = 0) -> DataFrame:
    """Sets that meet on a path (columns bucket, set), split further while more than a few meet."""
    path = F.get("path", F.lit(level))
    met = rows.withColumn("bucket", path).where(F.col("bucket") != 0)
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    met = met.join(sizes, "bucket")
    if level == DEPTH - 1:
        return met.select("bucket", "set")
    met = written(met)
    few = F.col("n") <= SMALL_BUCKET
    return met.where(few).select("bucket", "set").unionByName(buckets(met.where(~few).select("set", "path"), level + 1))


def suggestions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets (a, b) that connect all whose signatures are alike, a bucket at a time.

    A set that is not settled yet is compared with the whole bucket and joined
    with all that are near.  Those very close to it are settled with it, as
    whatever is similar to them is near enough to it to be joined as well.
    There are fewer pairs than sets, however dense the bucket is.
    """
    for bucket in groups(batches, "bucket"):
        sets, first = np.unique(bucket["set"].to_numpy(), return_index=True)
        if len(sets) < 2:
            continue
        signs = np.frombuffer(b"".join(bucket["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)[first]
        settled, root = np.zeros(len(sets), bool), np.arange(len(sets))
        for k in range(len(sets)):
            if settled[k]:
                continue
            alike = (signs == signs[k]).mean(axis=1)
            settled |= alike >= SETTLED
            joined = np.unique(root[alike >= SUGGESTED])
            root[np.isin(root, joined)] = joined[0]
            if not root.any():
                break
        apart = root != np.arange(len(sets))
        if apart.any():
            yield pa.RecordBatch.from_arrays([pa.array(sets[apart]), pa.array(sets[root[apart]])], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to: columns node, label.

    Every round takes the smallest label next to a node and then the label of
    that label, so long chains shrink quickly.  Rounds are written out.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = written(step.join(jump, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("next", "label")).alias("label")))
        labels = step.select("node", "label")
        if not step.where(F.col("old") != F.col("label")).take(1):
            return labels


def exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For each set of a group, how many others are similar and the smallest set it is connected to."""
    for group in groups(batches, "pair"):
        sets, first = np.unique(group["set"].to_numpy(), return_index=True)
        lists = group["grams"].take(pa.array(first)).combine_chunks()
        part = group["part"].to_numpy()[first]
        gram, offsets = flat(lists)
        sizes, rows = np.diff(offsets), np.repeat(np.arange(len(sets)), np.diff(offsets))
        _, token = np.unique(gram, return_inverse=True)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(token, kind="stable")
        token, rows = token[order], rows[order]
        for start in range(0, int(token[-1]) + 1, 4096):
            low, high = np.searchsorted(token, (start, start + 4096))
            present = np.zeros((len(sets), min(4096, int(token[-1]) + 1 - start)), np.float32)
            present[rows[low:high], token[low:high] - start] = 1
            shared += present @ present.T
        linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if group["cross"][0].as_py():
            linked &= part[:, None] != part[None, :]
        label = np.arange(len(sets))
        while True:
            near = np.minimum(label, np.where(linked, label[None, :], len(sets)).min(axis=1))
            near = near[near]
            if (near == label).all():
                break
            label = near
        yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(linked.sum(axis=1)), pa.array(sets[label])],
                                         ["set", "links", "root"])


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8,
                      recall: float = 0.99) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest key (an integer) among all documents that
    chains of similar texts connect.  ``n_links`` counts the different gram
    sets similar to this one; texts with the same set count once, as
    ``n_copies`` of it.  A text under five words is similar to texts with the
    same words only.  A text without words is alone in its class.  Rows that
    repeat a key are documents of their own.

    Groups of candidates are compared in blocks of about 1000 sets, each pair
    of blocks in a task of its own, so only counts leave a large group.
    """
    sample, runs = runs_for(recall, similarity)
    number = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    sketched = written(docs.select(
        F.col(key), number.alias("_key"), F.xxhash64(text).alias("text_key"),
        sketches(word_hashes(F.col(text)), sample, runs).alias("s")).select(key, "_key", "text_key", "s.*"))
    sets = written(sketched.where(F.col("set").isNotNull()).groupBy("set").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("_key", "text_key")).alias("chosen"),
        F.min(key).alias("smallest"), F.min(F.struct("signature", "paths")).alias("s")))
    met = buckets(sets.select("set", F.explode("s.paths").alias("path")))
    pairs = (met.join(sets.select("set", F.col("s.signature").alias("signature")), "set")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(suggestions, "a long, b long"))
    members = components(pairs).withColumnRenamed("node", "set")
    blocks = members.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    members = members.join(blocks, "label").join(sets.select("set", "chosen.*"), "set")

    def grams(column: pa.Array) -> pa.Array:
        values, offsets = flat(column)
        found, row = gram_sets(values, offsets)
        ends = np.searchsorted(row, np.arange(len(offsets)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))

    texts = (docs.select(number.alias("_key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
             .join(members, ["_key", "text_key"]).dropDuplicates(["set"])
             .select("set", "label", "parts", F.arrow_udf(grams, "array<long>")(word_hashes(F.col("text"))).alias("grams")))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    meeting = (texts.withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("set", "part", "grams", (F.col("part") != F.col("other")).alias("cross"), F.xxhash64(
                   "label", F.least("part", "other"), F.greatest("part", "other")).alias("pair")))
    # a block meets itself once and every other block once, so no pair of sets is counted twice
    links = written(meeting.repartition("pair").sortWithinPartitions("pair").mapInArrow(
        lambda batches: exact_links(batches, similarity), "set long, links long, root long"))
    classes = components(links.select(F.col("set").alias("a"), F.col("root").alias("b")))
    known = (sets.select("set", "smallest", "n_copies")
             .join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
             .join(classes.select(F.col("node").alias("set"), "label"), "set", "left")
             .withColumn("label", F.coalesce("label", "set")))
    known = known.join(known.groupBy("label").agg(F.min("smallest").alias("class_id")), "label")
    return sketched.select(key, "set").join(known.select("set", "class_id", "links", "n_copies"), "set", "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("n_copies", F.lit(1).cast("long")).alias("n_copies"))
