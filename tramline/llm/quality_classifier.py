"""A quality classifier from two views of a document that teach each other.

One view is the content: which words and runs of symbols occur.  The other is
what a page's metadata tell: source, language, length and layout.  Each gets a
classifier of its own.  In every round, unlabelled documents of which one view
is confident become training examples for the other, unless that one is
confident of the opposite.  Labelled documents held back from training then
calibrate both views and weigh them into one score for all documents.

Only the labelled rows that serve for fitting are a sample, of ``label_rows``.
In every round both views score all documents, and those that one view is most
confident of are taken from all unlabelled ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import text_blocks, utf8, written

CONTENT_BITS, METADATA_BITS = 18, 10
ROUNDS = 3
CONFIDENT = 0.95
TAUGHT_SHARE = 0.1
BLOCK_BYTES = 1 << 18
_KIND = np.array([0 if b <= 32 else 1 if chr(b).isalpha() or b >= 128 else 2 if 48 <= b <= 57 else 3
                  for b in range(256)], np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.int64)
_MIX = np.random.default_rng(11).integers(0, 1 << 63, 256 * 64, dtype=np.uint64)

Features = tuple[np.ndarray, np.ndarray]


def hashed(names: np.ndarray, bits: int) -> np.ndarray:
    """Buckets for 64-bit numbers."""
    return ((names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def features(texts: pa.Array, sources: pa.Array, langs: pa.Array, first: int, last: int) -> tuple[Features, Features]:
    """Buckets present in rows ``first`` to ``last`` and their rows (from 0), for content and metadata."""
    own, ends = utf8(texts, first, last)
    rows, sizes = last - first, np.diff(ends, prepend=0)
    row = np.repeat(np.arange(rows), sizes)
    kind = _KIND[own]
    starts = np.flatnonzero((np.diff(kind, prepend=9) != 0) | (np.diff(row, prepend=-1) != 0))
    inside = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
    names = np.add.reduceat(_MIX[_LOWER[own] * 64 + inside % 64], starts) if len(own) else np.zeros(0, np.uint64)
    full = kind[starts] > 0
    names, of = names[full], row[starts][full]
    count = np.maximum(1, np.bincount(of, minlength=rows))
    present = np.unique((of << CONTENT_BITS) | hashed(names, CONTENT_BITS))
    content = present & ((1 << CONTENT_BITS) - 1), present >> CONTENT_BITS

    share = lambda where: np.bincount(row[where], minlength=rows) / np.maximum(1, sizes)
    again = np.bincount(of[1:][(names[1:] == names[:-1]) & (of[1:] == of[:-1])], minlength=rows) / count
    layout = [
        np.log2(1 + sizes), np.log2(1 + np.bincount(row[own == 10], minlength=rows)),
        20 * share((own >= 65) & (own <= 90)), 20 * share(kind == 3), 20 * share(kind == 2), 20 * again,
        10 * np.bincount(content[1], minlength=rows) / count, sizes / count]
    text_hash = lambda column: np.array([sum(ord(c) * 31 ** i for i, c in enumerate(str(x))) % (1 << 40)
                                         for x in column.slice(first, rows).to_pylist()], np.int64)
    levels = [np.minimum(63, x).astype(np.int64) for x in layout] + [text_hash(sources), text_hash(langs)]
    page = np.stack([hashed(level * 16 + k, METADATA_BITS) for k, level in enumerate(levels)], axis=1)
    return content, (page.ravel(), np.repeat(np.arange(rows), len(levels)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def descend(gradient, size: int, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Weights after ``steps`` of gradient descent with a step size of its own for each weight."""
    weights, seen = np.zeros(size), np.full(size, 1e-12)
    for _ in range(steps):
        g = gradient(weights)
        seen += g * g
        weights -= rate * g / np.sqrt(seen)
    return weights


@dataclass
class View:
    """A linear classifier over buckets: ``weights`` ends with the intercept."""

    weights: np.ndarray

    @staticmethod
    def fit(data: Features, rows: np.ndarray, good: np.ndarray, bits: int, ridge: float = 3e-3) -> View:
        """Logistic regression on buckets scaled by how much more often good documents have them."""
        place = np.full(data[1].max(initial=0) + 2, -1)
        place[rows] = np.arange(len(rows))
        bucket, row = data[0][place[data[1]] >= 0], place[data[1]][place[data[1]] >= 0]
        size, n_good = 1 << bits, good.sum()
        seen = np.bincount(bucket, minlength=size)
        with_good = np.bincount(bucket, weights=good[row], minlength=size)
        scale = np.log((with_good + 0.5) / (n_good + 1)) - np.log((seen - with_good + 0.5) / (len(good) - n_good + 1))
        scale[seen < 3] = 0
        bucket, row = bucket[scale[bucket] != 0], row[scale[bucket] != 0]
        balance = np.where(good > 0, 0.5 / max(1, n_good), 0.5 / max(1, len(good) - n_good))

        def gradient(w: np.ndarray) -> np.ndarray:
            score = np.bincount(row, weights=(w[:-1] * scale)[bucket], minlength=len(rows)) + w[-1]
            error = (sigmoid(score) - good) * balance
            return np.append(np.bincount(bucket, weights=error[row], minlength=size) * scale + ridge * w[:-1],
                             error.sum())

        weights = descend(gradient, size + 1)
        weights[:-1] *= scale
        return View(weights)

    def score(self, data: Features, rows: int) -> np.ndarray:
        return np.bincount(data[1], weights=self.weights[data[0]], minlength=rows) + self.weights[-1]


def stacked(content: np.ndarray, page: np.ndarray) -> np.ndarray:
    """What the final score weighs: both views, the more doubtful of them, and a constant."""
    a, b = np.clip(content, -20, 20), np.clip(page, -20, 20)
    return np.stack([a, b, np.minimum(a, b), np.ones(len(a))], axis=1)


@dataclass
class QualityModel:
    content: View
    page: View
    blend: np.ndarray

    def score(self, data: tuple[Features, Features], rows: int) -> np.ndarray:
        return sigmoid(stacked(self.content.score(data[0], rows), self.page.score(data[1], rows)) @ self.blend)


@dataclass(frozen=True)
class Lesson:
    """Documents that one view teaches the other: how many at most, and with which label."""

    teacher: int
    pupil: int
    label: float
    most: int


def joined(data: Features, more: Features, rows: int) -> Features:
    """Features of both, those of ``more`` numbered after the ``rows`` of the others."""
    return np.append(data[0], more[0]), np.append(data[1], more[1] + rows)


def co_train(data: tuple[Features, Features], good: np.ndarray, examples: Callable,
             rounds: int = ROUNDS) -> QualityModel | None:
    """Fit on rows labelled 1 or 0 in ``good``; None without both labels.

    ``examples(views, lessons)`` gives, for each lesson, the features of the
    unlabelled documents that the teacher is most confident of.
    """
    rows, bits = len(good), (CONTENT_BITS, METADATA_BITS)
    held, known = np.arange(rows)[3::4], np.delete(np.arange(rows), np.s_[3::4])
    if len(set(good[held])) < 2 or len(set(good[known])) < 2:
        return None
    labelled, taught = data, [(known, good[known]), (known, good[known])]
    data = list(data)
    for left in range(rounds, -1, -1):
        views = [View.fit(data[v], *taught[v], bits[v]) for v in (0, 1)]
        if not left:
            break
        lessons = [Lesson(teacher, 1 - teacher, label, int(TAUGHT_SHARE * (taught[1 - teacher][1] == label).sum()) + 1)
                   for teacher in (0, 1) for label in (1.0, 0.0)]
        for lesson, (number, found) in zip(lessons, examples(views, lessons)):
            new = np.arange(rows, rows + number)
            data = [joined(data[v], found[v], rows) for v in (0, 1)]
            rows += number
            old = taught[lesson.pupil]
            taught[lesson.pupil] = np.append(old[0], new), np.append(old[1], np.full(number, lesson.label))
    x = stacked(*[views[v].score(labelled[v], len(good))[held] for v in (0, 1)])
    y = good[held]
    blend = descend(lambda w: x.T @ (sigmoid(x @ w) - y) / len(y) + 1e-3 * w, x.shape[1], steps=500)
    return QualityModel(*views, blend)


def extracted(docs: DataFrame) -> DataFrame:
    """``docs`` with the buckets of both views in ``content`` and ``page`` instead of text, source and lang."""
    def extract(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        texts, out = texts.fill_null(""), []
        for start, end in text_blocks(texts, BLOCK_BYTES):
            (content, of), (page, _) = features(texts, sources, langs, start, end)
            cuts = np.searchsorted(of, np.arange(1, end - start))
            out += [{"content": c, "page": p} for c, p in zip(np.split(content, cuts), page.reshape(end - start, -1))]
        return pa.array(out, pa.struct([("content", pa.list_(pa.int32())), ("page", pa.list_(pa.int32()))]))

    kind = "content array<int>, page array<int>"
    found = F.arrow_udf(extract, kind)("text", "source", "lang")
    return docs.withColumn("f", found).select("*", "f.*").drop("text", "source", "lang", "f")


def as_features(lists: pa.ChunkedArray) -> Features:
    lists = [np.asarray(x.as_py(), np.int64) for x in lists]
    return (np.concatenate(lists or [np.zeros(0, np.int64)]),
            np.repeat(np.arange(len(lists)), np.array([len(x) for x in lists], np.int64)))


def train_quality_model(docs: DataFrame, labels: DataFrame, label_rows: int = 8000) -> QualityModel | None:
    """Fit on up to ``label_rows`` labelled documents, chosen by a hash of their id, and all unlabelled ones.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1); the worst label of a
    repeated id counts.  Returns None if the sample lacks good or bad ones.
    """
    worst = labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull()).groupBy("doc_id").agg(
        F.min(F.col("good").cast("double")).alias("good"))
    chosen = worst.orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows)
    docs = docs.select("doc_id", "text", "source", "lang").where(F.col("doc_id").isNotNull())
    sample = extracted(docs.join(F.broadcast(chosen), "doc_id")).toArrow()
    if not sample.num_rows:
        return None
    sample = sample.sort_by("doc_id")
    sample = sample.take(np.random.default_rng(5).permutation(sample.num_rows))
    used: set[int] = set()

    def examples(views: list[View], lessons: list[Lesson]) -> list[tuple[int, tuple[Features, Features]]]:
        sent = docs.sparkSession.sparkContext.broadcast(views)

        def beliefs(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
            texts, out = texts.fill_null(""), []
            for start, end in text_blocks(texts, BLOCK_BYTES):
                data = features(texts, sources, langs, start, end)
                out.append(sigmoid(np.stack([sent.value[v].score(data[v], end - start) for v in (0, 1)])))
            both = np.concatenate(out, axis=1) if out else np.zeros((2, 0))
            return pa.StructArray.from_arrays([pa.array(both[0]), pa.array(both[1])], ["b0", "b1"])

        scored = written(docs.select("doc_id", F.arrow_udf(beliefs, "b0 double, b1 double")("text", "source", "lang").alias("b"))
                         .select("doc_id", "b.*").join(worst, "doc_id", "left_anti"))
        found = []
        for lesson in lessons:
            own, other = (F.col(f"b{v}") if lesson.label else 1 - F.col(f"b{v}") for v in (lesson.teacher, lesson.pupil))
            # documents that taught before are at most len(used), so enough others are left
            best = (scored.where((own >= CONFIDENT) & (other > 1 - CONFIDENT)).orderBy(own.desc(), "doc_id")
                    .limit(lesson.most + len(used)).select("doc_id").collect())
            new = [i for i in dict.fromkeys(row.doc_id for row in best) if i not in used][:lesson.most]
            used.update(new)
            found.append(new)
        place = docs.sparkSession.createDataFrame(
            [(i, k) for k, ids in enumerate(found) for i in ids], "doc_id long, lesson int")
        taken = extracted(docs.join(F.broadcast(place), "doc_id")).toArrow().sort_by([("lesson", "ascending"), ("doc_id", "ascending")])
        of = taken["lesson"].to_numpy()
        parts = [taken.filter(pa.array(of == k)) for k in range(len(lessons))]
        return [(part.num_rows, (as_features(part["content"]), as_features(part["page"]))) for part in parts]

    return co_train((as_features(sample["content"]), as_features(sample["page"])), sample["good"].to_numpy(), examples)


def score_quality(docs: DataFrame, model: QualityModel | None, score: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a document is good, from ``text``, ``source`` and ``lang``.

    A null text, or one without anything but blanks, scores 0.  Without a model every
    other document scores 1.
    """
    blank = F.coalesce(~F.col("text").rlike(r"[^\x00-\x20]"), F.lit(True))
    if model is None:
        return docs.withColumn(score, F.when(blank, 0.0).otherwise(1.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [sent.value.score(features(texts, sources, langs, start, end), end - start)
                 for start, end in text_blocks(texts, BLOCK_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score, F.when(blank, 0.0).otherwise(
        F.arrow_udf(judge, "double")("text", "source", "lang")))
