"""SimHash links, phrases and spelling variants against plain Python versions; all texts are made up for the tests."""

import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tramline.llm import simhash
from tramline.llm.collocations import collocations, hash_totals, phrase_hashes
from tramline.llm.simhash import link_fingerprints, near_fingerprints
from tramline.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, n string, fingerprint string, word string, label string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts, langs=("en", "de", None)):
    rows = [(i, t, langs[i % len(langs)], "n", "f", "w", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def smallest_reachable(nodes, linked):
    root = {x: x for x in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {x: top(x) for x in nodes}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_links(texts):
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    root = smallest_reachable(range(len(texts)), near)
    return {(i, f"{p:016x}", root[i]) for i, p in enumerate(prints)}


def prose(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = [a + b + c for a in ("stra", "ber", "Méli") for b in ("lin", "tun", "ß") for c in ("gen", "er", "é×", "EN")]
    base = [prose(rnd, words, 300) for _ in range(6)]
    near = [t[:k] + "x" + t[k:] for t in base for k in (40, 900, 1500)]
    marks = [re.sub(" ", lambda m: rnd.choice((" ", "  ", "\t", ". ", "\n", ";", "\x0b")), t) for t in base]
    odd = [None, "", " \t\n", "One", "one", "one two", "a\x00b \x1c c", "É é Ç", "漢字 😀 漢字", "...,,,", "x" * 3000]
    return base + near + marks + odd + base[:2] + [None, prose(rnd, words, 5000)]


def test_simhash_links(spark, texts):
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in link_fingerprints(documents(spark, texts)).collect()}
    assert found == plain_links(texts)


def test_simhash_of_empty_tables_and_missing_keys(spark):
    docs = documents(spark, ["same words here", "same words here"])
    assert link_fingerprints(docs.limit(0)).count() == 0
    unnamed = docs.selectExpr("if(doc_id = 0, null, doc_id) as doc_id", "text")
    assert [r.component_id for r in link_fingerprints(unnamed).collect()] == [1, 1]


def test_trees_of_a_dense_shard_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_NODES", 50)
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(200)}
    for centre in (0, (1 << 64) - 1, rnd.getrandbits(64)):
        values |= {centre ^ sum(1 << rnd.randrange(64) for _ in range(rnd.randrange(6))) & (1 << 64) - 1 for _ in range(150)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    pairs = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert smallest_reachable(values, near) == smallest_reachable(values, [(r.a, r.b) for r in pairs])
    assert all(r.a != r.b for r in pairs)


def plain_phrases(docs, frequent, reported):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= frequent}
        inside = {(p[i:j], a) for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        rows = []
        for p, a in known.items():
            if (p, a) not in inside:
                score, _, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:reported], 1)}
    return out


@pytest.mark.parametrize("bits", [28, 15])
def test_phrases(spark, texts, bits, monkeypatch):
    monkeypatch.setattr("tramline.llm.collocations.COUNTS_HELD", 1 << (bits - 8))
    docs = documents(spark, texts + ["to be, to be or not to be. New York City\nnew york city; York"] * 9)
    expected = plain_phrases([(r.lang, r.text) for r in docs.collect()], 9, 40)
    found = collocations(docs, frequent=9, reported=40, bits=bits).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 60


def test_phrases_of_an_empty_table(spark, texts):
    assert collocations(documents(spark, texts).limit(0)).count() == 0


def plain_variants(texts):
    seen = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            seen[run] += 1
    n = {w: k for w, k in seen.items() if len(w) >= 6 and k >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    form, count = {}, {}
    for w in n:
        others = [x for x in n if near(w, x)]
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w], count[w] = best if best and n[best] >= 5 * n[w] else None, len(others)

    def last(w):
        return w if form[w] is None else last(form[w])

    return {(w, form[w], last(w), n[w], count[w], n.get(form[w])) for w in n}


def test_spelling_variants(spark, texts):
    chain = " ".join(w for w, k in (("planet", 1), ("planets", 5), ("planetsé", 25), ("lanets", 1), ("plan÷ts", 3),
                                    ("PLANES", 1), ("tenalp", 7), ("plonets", 1)) for _ in range(k))
    rows = texts + [chain] * 7
    found = [tuple(r) for r in spelling_variants(documents(spark, rows)).collect()]
    expected = plain_variants(rows)
    assert set(found) == expected and len(found) == len(expected)
    assert ("planet", "planets", "planetsé") in {r[:3] for r in found}


def test_spelling_of_empty_tables_and_missing_keys(spark):
    docs = documents(spark, ["window"] * 6)
    assert spelling_variants(docs.limit(0)).count() == 0
    assert [tuple(r) for r in spelling_variants(docs.selectExpr("cast(null as long) doc_id", "text")).collect()] == [
        ("window", None, "window", 6, 0, None)]


def test_phrase_hashes_depend_on_the_phrase_alone():
    phrases = ["to be", "be to", "x", "xx", "caf\u00e9 noir", "to be", "a" * 64 + "b", "b" + "a" * 64]
    hashes = phrase_hashes(pa.array(phrases))
    assert len(set(hashes.tolist())) == len(set(phrases)) and hashes[0] == hashes[5]
    assert phrase_hashes(pa.array(phrases).slice(3, 3)).tolist() == hashes[3:6].tolist()
    assert len(phrase_hashes(pa.array([], pa.string()))) == 0
    found, n = hash_totals(hashes)
    assert dict(zip(found.tolist(), n.tolist())) == Counter(hashes.tolist())
    assert [len(x) for x in hash_totals(hashes[:0])] == [0, 0]
