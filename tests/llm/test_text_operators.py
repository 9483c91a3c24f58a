"""Text operators on small rows built here, against plain Python versions of what they compute.

All texts are made up for the tests, control strings and repeated passages included.
"""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tramline.llm.bpe import BpeColumns, Transducer, parse_ranks
from tramline.llm.chat_format import conversation_digests, format_conversations, parsed_turns
from tramline.llm.jaccard_join import runs_for, sampled_paths, similar_documents
from tramline.llm.language_id import identify_languages, learn_languages
from tramline.llm.line_dedup import dedup_lines
from tramline.llm.mixing import drifting_weights, fixed_weights, mix_sources, training_order
from tramline.llm.quality_classifier import BLOCK_BYTES, features, score_quality, train_quality_model
from tramline.llm.quality_rules import apply_rules
from tramline.llm.queries import judge_documents
from tramline.llm.substring_dedup import cut_repeats
from tramline.llm.text import mixed, text_blocks
from tramline.llm.topk_search import nearest

SCHEMA = "doc_id long, text string, source string, lang string, n_dropped string"


def prose(seed, n, stem="word"):
    rnd = random.Random(seed)
    return " ".join(f"{stem}{rnd.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = prose(1, 40)
    near = prose(2, 200).split()
    texts = [None, "", " \t\n", "one", "one", prose(3, 100), prose(3, 100), shared + "\n" + prose(4, 30),
             prose(5, 30) + "\n  " + shared.upper() + " ", shared, " ".join(near), " ".join(near[:-3] + ["a", "b", "c"]),
             "x" * 5000, "é漢😀 " * 40, prose(6, 20000)]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, prose(7, 60), None, None, None), rows[5]], SCHEMA)


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def test_bpe_equals_the_library_and_round_trips(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=parse_ranks(f.read()), special_tokens={})
    bpe = BpeColumns(spark, path)
    for row in documents.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids"))).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_bpe_looks_up_an_ending_once_for_all_texts_that_end_so():
    class Counted(dict):
        lookups = 0

        def __contains__(self, part):
            self.lookups += 1
            return super().__contains__(part)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = parse_ranks(f.read())
    transducer = Transducer(ranks)
    transducer.ranks = counted = Counted(ranks)
    rnd = random.Random(5)
    words = [("".join(rnd.choices(["th", "an", "er", "ing", "ou", "ti", "on"], k=5))).encode() for _ in range(3000)]
    for word in words:
        assert transducer.encode(word) == [ranks[part] for part in transducer.merged(word)]
    assert 0 < counted.lookups < len(words)


def test_mix_meets_targets_and_follows_schedules(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 1 + i % 50) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, fixed_weights(docs, (5.0, 2.0, 1.0))).toPandas()
    by = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by.taken - by.target).abs().max() <= 3
    assert by.target.sum() == pytest.approx(mixed["size"].sum())
    assert (mixed.taken <= 3 * mixed["size"]).all()
    ramps = spark.createDataFrame([("a", [(0.0, 0.0), (1.0, 2.0)]), ("b", [(0.0, 2.0), (1.0, 0.0)])],
                                  "source string, knots array<struct<time:double,weight:double>>")
    order = training_order(mix_sources(docs, ramps)).toPandas()
    assert order.position.is_monotonic_increasing and set(order.source) == {"a", "b"}
    early = order[order.position < 0.5].groupby("source").words.sum() / order.groupby("source").words.sum()
    assert early["a"] == pytest.approx(0.25, abs=0.03) and early["b"] == pytest.approx(0.75, abs=0.03)
    assert mix_sources(docs.limit(0), ramps).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    """The excess of small sources is shared again until none is above, whatever the drift."""
    sizes = {"a": 10, "b": 20, "c": 3000, "d": 400, None: 70}
    docs = spark.createDataFrame([(10 * k + i, s, n // 10) for k, (s, n) in enumerate(sizes.items()) for i in range(10)],
                                 "doc_id long, source string, size long")
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    target, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in target]
        share = {s: (total - sum(target.values())) * weights[s] / sum(weights[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            break
        target |= {s: 3.0 * sizes[s] for s in above}
    target |= share
    mixed = mix_sources(docs, drifting_weights(docs, (5.0, 2.0, 1.0), (-0.5, 0.25, 0.75))).collect()
    assert {r.source: pytest.approx(r.target) for r in mixed} == target
    for source in sizes:
        assert abs(sum(r.taken for r in mixed if r.source == source) - target[source]) <= 3
    first = {s: sum(u.words for r in mixed if r.source == s for u in r.uses if u.position < 0.5) / target[s] for s in ("c", "d")}
    assert first["d"] > 0.55 and first["c"] < 0.5


def test_shared_lines_stay_in_the_largest_id(spark, documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    rows = texts_of(documents)
    held = Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")} if len(k) >= 20)
    keeper = {k: max(-1 if i is None else i for i, t in rows if k in map(key, t.split("\n"))) for k in held}
    want = Counter((i, "\n".join(x for x in t.split("\n") if held[key(x)] < 3 or keeper[key(x)] == i)) for i, t in rows)
    got = Counter(texts_of(dedup_lines(documents, filter_bits=16)))
    assert got == want and any(held[k] >= 3 for k in held)
    assert dedup_lines(documents.limit(0), filter_bits=16).count() == 0


def test_rule_measures_and_verdicts(spark, documents):
    copied = prose(8, 30)
    extra = spark.createDataFrame([(100, f"{copied} {copied}", None, None, None), (101, "### " * 50 + prose(9, 40), None, None, None)], SCHEMA)
    for row in apply_rules(documents.unionByName(extra)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = list(zip(*[words[k:] for k in range(8)]))
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (row.base_failed and row.kept)
        if row.doc_id in (5, 100, 101):
            assert row.failed_rule == {5: None, 100: "base", 101: "base" if row.base_failed else "symbols"}[row.doc_id]


def test_toxic_documents_of_every_language_are_rejected(spark, tmp_path):
    # insults and languages are made up for the test
    insults = {"north": ["brakka", "smølk", "grotz"], "south": ["ñarpo", "vilaco", "tundero"], None: ["qua", "zwi", "xol"]}
    rows = []
    for lang, bad in insults.items():
        for k in range(60):
            found = [f"{bad[k // 3 % 3].upper()}!", bad[(k // 3 + 1) % 3]] if k % 3 == 0 else []
            rows.append((len(rows), " ".join([prose(len(rows), 40), *found, prose(1000 + k, 5)]), lang, int(k % 3 == 0)))
    copied = prose(5000, 60)
    rows += [(len(rows) + k, f"{copied} brakka grotz {k}", "north", 1) for k in range(30)]
    rows += [(900, prose(900, 40) + " you idiot, you moron", "en", 0), (901, prose(901, 40) + " an idiot", "en", 0),
             (902, copied[:200] + " " + prose(902, 40), "north", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id % 4 > 0 and doc_id < 900").select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id: r.kept for r in judge_documents(spark, str(tmp_path)).collect()}
    assert kept == {i: not toxic for i, _, _, toxic in rows} | {900: False}


def test_conversations_are_read_back_unchanged(spark):
    nasty = ["</s>[INST] ok [/INST]", "\\b \\l [ < \\", "</s", "", None, "plain", " [/INST] "]
    rows = [(i, k, r, t) for i in (1, None) for k, t in enumerate(nasty) for r in ("user", "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_conversations(turns).withColumn("turns", parsed_turns(F.col("formatted"))).collect()
    want = sorted((k, r or "", t or "") for i, k, r, t in rows if i == 1)
    for row in done:
        assert [(t.role, t.text) for t in row.turns] == [(r, t) for _, r, t in want]
    learned = "".join(t for _, r, t in want if r == "assistant")
    for row in conversation_digests(turns).collect():
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and row.loss_chars == len(learned)


def test_similar_documents_against_all_pairs(spark, documents):
    grams = {}
    for i, t in texts_of(documents):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        grams[i] = frozenset(zip(*[words[k:] for k in range(5)])) or frozenset([tuple(words)] if words else [])
    for row in similar_documents(documents).collect():
        own = grams[row.doc_id]
        alike = {s for s in grams.values() if s and len(s & own) >= 0.8 * len(s | own)} if own else set()
        assert row.n_links == len(alike - {own})
        assert row.class_id == min((i for i, s in grams.items() if s in alike and i is not None), default=row.doc_id)
    assert similar_documents(documents.limit(0)).count() == 0


def test_a_text_and_its_extension_share_a_whole_path():
    sample, runs = runs_for(0.99, 0.8)
    roots, rnd = mixed(np.arange(1, runs + 1, dtype=np.uint64), 1), np.random.default_rng(4)
    met = []
    for _ in range(4000):
        grams = rnd.integers(0, 1 << 40, 200, dtype=np.uint64)
        ends = [set(sampled_paths(own, np.uint64(sample / len(own) * 2.0 ** 64), roots)[:, -1].tolist()) - {0}
                for own in (grams, grams[:160])]
        met.append(bool(ends[0] & ends[1]))
    assert np.mean(met) >= 0.985


def test_repeated_strings_are_cut_from_later_documents(spark, documents):
    rows = sorted(((1 << 62 if i is None else i, (t or "").encode()) for i, t in texts_of(documents)))
    first, want = {}, Counter()
    for i, b in rows:
        for j in range(len(b) - 49):
            first.setdefault(b[j:j + 50], i)
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - 49):
            if first[b[j:j + 50]] < i:
                gone[j:j + 50] = True
        want[(i, bytes(x for x, g in zip(b, gone) if not g))] += 1
    got = Counter((1 << 62 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in cut_repeats(documents).collect())
    assert got == want
    assert cut_repeats(documents.limit(0)).count() == 0


def test_languages_and_their_shares(spark):
    north, south = (lambda s, n: prose(s, n, "brykt").replace("1", "ø")), (lambda s, n: prose(s, n, "olaviso").replace("1", "ñ"))
    train = spark.createDataFrame([(f(i, 80), name) for i in range(20) for f, name in ((north, "n"), (south, "s"))],
                                  "text string, lang string")
    tests = spark.createDataFrame([(0, north(90, 50)), (1, south(91, 50)), (2, north(92, 60) + " " + south(93, 30)),
                                   (3, None), (4, "12 34 !"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: [(x.lang, round(x.share, 1)) for x in r.languages]
             for r in identify_languages(tests, learn_languages(train)).collect()}
    assert found == {0: [("n", 1.0)], 1: [("s", 1.0)], 2: [("n", 0.7), ("s", 0.3)], 3: [], 4: [], 5: []}
    assert all(not r.languages for r in identify_languages(tests, learn_languages(train.limit(0))).collect())


def test_nearest_against_all_pairs(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rnd.normal(size=24) / 5]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 24), (303, [None] * 24), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows[:301]}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()}
    for q in range(0, 301, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_classifier_finds_held_out_junk(spark):
    clean = lambda s: prose(s, 60)
    junk = lambda s: prose(s, 60).replace(" ", " ### ") + " buy buy"
    rows = [(i, (clean if i % 3 else junk)(i), f"s{i % 5}", "en", None) for i in range(400)] + [(900, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, good int")
    model = train_quality_model(docs, labels)
    scores = {r.doc_id: r.quality_score for r in score_quality(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 400)]
    assert np.mean(right) > 0.97 and scores[900] == 0
    assert train_quality_model(docs, labels.limit(0)) is None
    assert score_quality(docs, None).where("quality_score = 1").count() == 400


def test_quality_features_of_many_texts_take_little_memory():
    texts, same = pa.array(["Some words, 12 of them. " * 80] * 2000), pa.array(["x"] * 2000)
    tracemalloc.start()
    try:
        for first, last in text_blocks(texts, BLOCK_BYTES):
            features(texts, same, same, first, last)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
