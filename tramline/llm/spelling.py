"""Spelling variants: rare words that are one letter away from a much more frequent one.

Words are grouped by their letters.  Letters with their repetitions are a binary
vector, and words one edit apart have vectors at most two bits apart.  The
letters are dealt into seven groups; whatever differs then lies in at most two
groups, so two such words agree in all letters of some five groups.  Each
choice of five is a signature.  Vectors with an equal signature are joined and
compared, and the words of near vectors are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import runs_of, text_blocks, utf8, written

GROUPS = 7
LENGTH = 6
OCCURRENCES = 5
TIMES_MORE = 5
MISSING_LETTER = 199
FORM_STEPS = 5
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
LATIN_LEAD = 0xC3  # the first of the two UTF-8 bytes of U+00C0 to U+00FF


def found_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur in each block of (id, text) rows, some of them with a letter missing."""
    for batch in batches:
        ids, texts = batch.columns
        for first, last in text_blocks(texts, 1 << 23):
            data, ends = utf8(texts, first, last)
            lead = data == LATIN_LEAD
            runs, row, _ = runs_of(LOWER[data], ends, ASCII_LETTER[data] | lead | np.append(False, lead[:-1]))
            if not len(runs):
                continue
            coded = runs.dictionary_encode()
            words = coded.dictionary.to_pylist()
            code = coded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(code, minlength=len(words))
            pair, times = np.unique(row * len(words) + code, return_counts=True)
            start = np.array([-1 if i is None else crc32(b"%d:" % i) for i in ids.slice(first, last - first).to_pylist()])
            start, code = start[pair // len(words)], pair % len(words)
            utf = [w.encode() for w in words]
            digest = np.fromiter(map(crc32, map(utf.__getitem__, code.tolist()), np.maximum(start, 0).tolist()),
                                 np.int64, len(code))
            out = dict(zip(words, counts.tolist()))
            for k in np.flatnonzero((digest % MISSING_LETTER == 0) & (start >= 0)):
                word, n = words[code[k]], int(times[k])
                at = int(digest[k]) % len(word)
                shorter = word[:at] + word[at + 1:]
                out[word] -= n
                out[shorter] = out.get(shorter, 0) + n
            out = {w: n for w, n in out.items() if n and len(w) >= LENGTH}
            yield pa.RecordBatch.from_arrays([pa.array(out.keys(), pa.string()), pa.array(out.values(), pa.int64())],
                                             ["word", "n"])


def letter_groups(words: DataFrame) -> list[str]:
    """The letters of all words, dealt into groups that hold about equally many; there are at most 90 letters."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    groups, load = [""] * GROUPS, [0] * GROUPS
    for row in sorted(letters, key=lambda r: (-r["count"], r["letter"])):
        k = load.index(min(load))
        groups[k] += row["letter"]
        load[k] += row["count"]
    return groups


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words (a, b), each once, that one edit turns into each other."""
    every = letter_groups(words)
    alphabet = "".join(every)

    def letters_in(word: Column, group: str) -> Column:
        others = "".join(c for c in alphabet if c not in group)
        kept = F.translate(word, others, "") if others else word
        return F.array_join(F.array_sort(F.split(kept, "")), "")

    parts = [f"p{k}" for k in range(GROUPS)]
    spelled = written(words.select("word", *[letters_in(F.col("word"), g).alias(p) for g, p in zip(every, parts)]))
    vectors = written(spelled.select(*parts).distinct().withColumn("vector", F.monotonically_increasing_id()))
    members = written(spelled.join(vectors, parts).select("vector", "word"))
    signatures = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(parts[i]).alias("left"), F.col(parts[j]).alias("right"),
                 F.xxhash64(F.lit(i), F.lit(j), *[p for k, p in enumerate(parts) if k not in (i, j)]).alias("signature"))
        for i, j in combinations(range(GROUPS), 2)])).alias("s")
    signed = written(vectors.select("vector", signatures).select("vector", "s.*"))
    x, y = signed.alias("x"), signed.alias("y")
    left, right = (F.col(f"x.{c}") != F.col(f"y.{c}") for c in ("left", "right"))
    size = [F.char_length(f"{t}.left") + F.char_length(f"{t}.right") for t in "xy"]
    # vectors that differ in one group only meet in six signatures; the first of these counts
    first = F.when(left & right, True).when(left, F.col("x.j") == F.when(F.col("x.i") == 0, 1).otherwise(-1)) \
        .when(right, F.col("x.i") == 0).otherwise(False)
    close = (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.vector") < F.col("y.vector")))
             .where(first & (F.abs(size[0] - size[1]) <= 1))
             .select(F.col("x.vector").alias("v"), F.col("y.vector").alias("w")))
    return (close.join(members.select(F.col("vector").alias("v"), F.col("word").alias("a")), "v")
            .join(members.select(F.col("vector").alias("w"), F.col("word").alias("b")), "w")
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "b"))


def spelling_variants(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every word of six letters or more that occurs five times or more, with the word it is a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case.  To imitate typing errors, one word in 199 loses a letter in a
    document, chosen by a checksum of the document's key and the word; rows
    with a null key lose none.  ``form`` is the most frequent word one edit
    away, if it is five times as frequent; ``root`` is where the forms of forms
    end.  Null texts have no words; repeated rows count as often as they occur.
    """
    words = written(docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
                    .mapInArrow(found_words, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES))
    pairs = near_words(words.select("word"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    other = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    near = (other.groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "b")).alias("best")))
    known = words.join(near, "word", "left")
    much = -F.col("best.less") >= TIMES_MORE * F.col("n")
    known = written(known.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                 F.when(much, F.col("best.b")).alias("form"), F.when(much, -F.col("best.less")).alias("form_n")))
    # a form is five times as frequent as its word, so a chain of forms has under 2 ** FORM_STEPS links
    steps = written(known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))

    def followed(links: DataFrame, _: int) -> DataFrame:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        return written(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))

    roots = reduce(followed, range(FORM_STEPS), steps)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
