"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in at most two bits are linked.

Different fingerprints are looked up in BK-trees.  A child hangs on its parent
by the integer Hamming distance between them, so a search follows only the
edges whose distance is within the radius of its own.  The fingerprints are
dealt into shards: two that differ in at most two bits agree in one of three
parts of their bits, so each fingerprint belongs to three shards and never has
to visit the others.  A tree is grown where the shard's rows meet; it is not
sent to all executors, as all trees together grow with the corpus.  Shards of
many fingerprints are cut into trees of bounded size, and every tree is sent to
all the shard's queries, in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.jaccard_join import components
from tramline.llm.text import join_counted, runs_of, text_blocks, utf8, written

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
PARTS = ((0, 22), (22, 21), (43, 21))
TREE_NODES = 4096
DISTANCES = 65
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False


def shingle_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of three words joined by single spaces, and its row; shorter texts have one run."""
    words, row, _ = runs_of(data, ends, IN_WORD[data])
    if not len(words):
        return np.zeros(0, np.uint64), row
    lengths = np.diff(np.frombuffer(words.buffers()[1], np.int32))
    starts = np.append(0, np.cumsum(lengths.astype(np.int64) + 1))
    spaced = np.full(starts[-1], ord(" "), np.uint8)
    gap = np.zeros(starts[-1], bool)
    gap[starts[1:] - 1] = True
    spaced[~gap] = np.frombuffer(words.buffers()[2], np.uint8)
    counts = np.bincount(row, minlength=len(ends))
    row_end = np.cumsum(counts)[row]
    at = np.arange(len(row))
    first = at == row_end - counts[row]
    whole = (at + SHINGLE_WORDS <= row_end) | (first & (counts[row] < SHINGLE_WORDS))
    low, high = starts[at[whole]], starts[np.minimum(at + SHINGLE_WORDS, row_end)[whole]] - 1
    text = spaced.tobytes()
    hashes = map(xxhash.xxh64_intdigest, map(text.__getitem__, map(slice, low.tolist(), high.tolist())), repeat(SEED))
    return np.fromiter(hashes, np.uint64, len(low)), row[whole]


def majority_bits(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Per row the number whose bits are those set in over half of its hashes; 0 without hashes."""
    out = np.zeros(rows, np.uint64)
    if len(hashes):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        often = 2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int64) > np.diff(np.append(starts, len(row)))[:, None]
        out[row[starts]] = np.packbits(often, axis=1).view(">u8").ravel()
    return out


def fingerprint(text: Column) -> Column:
    """The SimHash of a text's word 3-grams with A-Z in lower case, as a long; 0 for a text without words."""
    def prints(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        out = []
        for first, last in text_blocks(texts, 1 << 21):
            data, ends = utf8(texts, first, last)
            out.append(majority_bits(*shingle_hashes(LOWER[data], ends), last - first))
        return pa.array(np.concatenate(out or [np.zeros(0, np.uint64)]).view(np.int64))

    return F.arrow_udf(prints, "long")(text)


def grow_trees(values: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One BK-tree per ``root`` (the index of each value's first node), all grown level by level.

    Every value is a node.  An edge is the number ``parent * 65 + distance``;
    edges come back ascending, with the child at each.
    """
    pending = np.flatnonzero(root != np.arange(len(values)))
    at, edges, children = root[pending], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(pending):
        edge, first, which = np.unique(at * DISTANCES + np.bitwise_count(values[pending] ^ values[at]),
                                       return_index=True, return_inverse=True)
        edges.append(edge)
        children.append(pending[first])
        at = pending[first][which]
        placed = at == pending
        pending, at = pending[~placed], at[~placed]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    return edge[order], child[order]


def search_trees(values: np.ndarray, edges: np.ndarray, children: np.ndarray, queries: np.ndarray,
                 root: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) at most ``radius`` apart, starting each query at its root."""
    query, node, found = np.arange(len(queries)), root, []
    while len(query):
        apart = np.bitwise_count(queries[query] ^ values[node]).astype(np.int64)
        near = apart <= radius
        found.append((query[near], node[near]))
        low = np.searchsorted(edges, node * DISTANCES + np.maximum(apart - radius, 0))
        high = np.searchsorted(edges, node * DISTANCES + np.minimum(apart + radius, DISTANCES - 1), side="right")
        width = high - low
        query = np.repeat(query, width)
        node = children[np.arange(len(query)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(low, width)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query, node)


def connected(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of ``nodes`` is connected to by the pairs (a, b)."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        near = label.copy()
        np.minimum.at(near, label[a], low)
        np.minimum.at(near, label[b], low)
        near = near[near]
        if (near == label).all():
            return label
        label = near


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``cell``, cut anew so that none ends inside a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last or (held and held[0].column("cell")[-1].as_py() != cells[0]):
            cut = last if last else 0
            parts = held + ([batch.slice(0, cut)] if cut else [])
            if parts:
                yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that connect all fingerprints of a cell within the radius; fewer pairs than fingerprints."""
    for batch in whole_cells(batches):
        cell = batch.column("cell").to_numpy()
        value = batch.column("fingerprint").to_numpy().view(np.uint64)
        planted, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("in_tree", "in_query"))
        nodes, asking = np.flatnonzero(planted), np.flatnonzero(asked)
        if not len(nodes) or not len(asking):
            continue
        starts, which = np.unique(cell[nodes], return_index=True)
        own = np.searchsorted(starts, cell[nodes])
        edges, children = grow_trees(value[nodes], which[own])
        there = np.searchsorted(starts, cell[asking])
        met = (there < len(starts)) & (starts[np.minimum(there, len(starts) - 1)] == cell[asking])
        asking, there = asking[met], there[met]
        pairs = []
        for k in range(0, len(asking), TREE_NODES):
            query, node = search_trees(value[nodes], edges, children, value[asking[k:k + TREE_NODES]],
                                       which[there[k:k + TREE_NODES]])
            pairs.append((asking[k:k + TREE_NODES][query], nodes[node]))
        if not pairs:
            continue
        a, b = (np.concatenate(x) for x in zip(*pairs))
        label = connected(a, b, len(value))
        apart = label != np.arange(len(value))
        if apart.any():
            yield pa.RecordBatch.from_arrays([pa.array(value[apart].view(np.int64)),
                                              pa.array(value[label[apart]].view(np.int64))], ["a", "b"])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all of the different longs in ``fingerprint`` that differ in two bits or fewer."""
    shards = F.explode(F.array(*[
        F.lit(k << 22) + F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)
        for k, (low, width) in enumerate(PARTS)])).alias("shard")
    dealt = written(prints.select("fingerprint", shards))
    large = (dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TREE_NODES).cast("int").alias("trees"))
             .where(F.col("trees") > 1))
    tree = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    cells = (dealt.join(large, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
             .withColumn("tree", tree)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
             .select("fingerprint", F.xxhash64("shard", F.least("tree", "other"), F.greatest("tree", "other")).alias("cell"),
                     (F.col("tree") <= F.col("other")).alias("in_tree"), (F.col("tree") >= F.col("other")).alias("in_query")))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(near_pairs, "a long, b long")


def link_fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, its ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that chains of fingerprints with two
    or fewer differing bits reach, the document's own included.  Null, empty
    and blank texts have the fingerprint zero and are linked like any other.
    Texts under three words have one shingle of all their words.  Rows that
    repeat a key are kept; a null key is never the smallest while there is another.
    """
    printed = written(docs.select(F.col(key), fingerprint(F.col(text)).alias("fingerprint")))
    different = written(printed.groupBy("fingerprint").agg(F.min(key).alias("smallest"), F.count(F.lit(1)).alias("n")))
    linked = components(near_fingerprints(different)).withColumnRenamed("node", "fingerprint")
    labelled = different.join(linked, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    reach = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    known = written(labelled.join(reach, "label").select("fingerprint", "component_id", "n"))
    return join_counted(printed, known, "fingerprint", "n").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
