"""Rare cases in which a hash or a bound could give a wrong result; all rows are made up for the tests."""

import random

import numpy as np

from tramline.llm.substring_dedup import cut_repeats
from tramline.llm.topk_search import nearest


def test_texts_that_differ_in_the_order_of_pages_share_nothing(spark):
    """Records of 16 bytes; two bytes 4,096 apart change places, so every string of 50 bytes stays unique to a text."""
    rnd = random.Random(2)
    record = "".join(rnd.choice("abcdefgh") for _ in range(16))
    first = list(record * 512)
    for at in range(0, 4096, 16):
        first[at], first[at + 4096] = "0", "1"
    second = list(first)
    for at in range(0, 4096, 16):
        second[at], second[at + 4096] = second[at + 4096], second[at]
    texts = ["".join(first), "".join(second)]
    strings = [{t[i:i + 50] for i in range(len(t) - 49)} for t in texts]
    lost = set()
    for i in range(len(texts[1]) - 49):
        if texts[1][i:i + 50] in strings[0]:
            lost |= set(range(i, i + 50))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in cut_repeats(docs).collect()}
    assert found == {0: texts[0], 1: "".join(c for i, c in enumerate(texts[1]) if i not in lost)}


def plain_nearest(vectors, queries, k):
    whole = {i: np.floor(np.array(v) * 64).astype(object) for i, v in vectors}
    out = set()
    for q in queries:
        scores = sorted((-sum(whole[q] * v), i) for i, v in whole.items() if i != q)[:k]
        out |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(scores, 1)}
    return out


def test_ties_of_negative_scores_go_to_the_smallest_id(spark):
    rows = [(i, [1.0] * 8) for i in range(20_000, 0, -1)] + [(0, [-1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, -8 * 64 * 64) for i in range(1, 21)]


def test_search_over_several_blocks_and_large_components(spark, monkeypatch):
    monkeypatch.setattr("tramline.llm.topk_search.TILE_ROWS", 50)
    monkeypatch.setattr("tramline.llm.topk_search.QUERY_ROWS", 7)
    monkeypatch.setattr("tramline.llm.topk_search.TILES_PER_TASK", 2)
    rnd = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rnd.normal(size=8) * (i % 5)]) for i in range(600)]
    rows += [(600 + i, [1_000_000.0 + i, 1.0] * 4) for i in range(30)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    assert {tuple(r) for r in found} == plain_nearest(rows, [i for i, _ in rows if i % 20 == 0], 5)
    assert len(found) == 5 * 32
