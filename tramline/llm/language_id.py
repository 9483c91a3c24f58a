"""Which languages a text is written in, and how much of each.

A language is a distribution over hashed three-byte sequences of lower-cased
words, learned from labelled texts.  A text is a mixture: each of its words
comes from one language, and expectation-maximisation finds the proportions
that make its words most likely.  Languages are then admitted to the answer
one by one, largest share first, for as long as a further one raises the
likelihood by more than its parameter costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import text_blocks, utf8

GRAM_BITS = 16
ROUNDS = 10
BLOCK_VALUES = 1 << 22
UNKNOWN = "und"
_LETTER = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def grams(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed grams of rows ``first`` to ``last``, where each word's grams begin, and each word's row.

    Everything but a to z and bytes of longer characters separates words; a
    word's grams include the blanks around it.
    """
    own, ends = utf8(texts, first, last)
    # a blank in front of every row keeps words apart and gives each word one to begin with
    starts = np.concatenate(([0], ends[:-1]))
    letters = np.insert(_LETTER[own], starts, 32)
    letters = np.concatenate((letters, np.full(2, 32, np.uint8))).astype(np.uint32)
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    used = letters[1:-1] != 32
    begins = used & (letters[:-2] == 32)
    code = ((code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS))[used]
    word_starts = np.flatnonzero(begins[used])
    row_starts = starts + np.arange(len(starts))
    rows = np.searchsorted(row_starts, np.flatnonzero(begins), side="right") - 1
    return code, word_starts, rows + first


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every gram in each, from all rows with a language.

    Tasks add up grams before anything is shuffled.  What reaches the driver
    has one row per language and gram at most, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.columns
            names = np.array(names.to_pylist(), object)
            known, which = np.unique(names.astype(str), return_inverse=True)
            for first, last in text_blocks(texts, BLOCK_VALUES):
                code, words, rows = grams(texts, first, last)
                if not len(code):
                    continue
                label = np.repeat(which[rows], np.diff(np.append(words, len(code))))
                found = np.bincount(label * (1 << GRAM_BITS) + code, minlength=len(known) << GRAM_BITS)
                for name, row in zip(known, found.reshape(len(known), -1)):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(name)] * len(at)), pa.array(at.astype(np.int32)), pa.array(row[at])],
                ["lang", "gram", "n"])

    rows = labelled.where(F.col(lang).isNotNull()).select(F.lower(F.coalesce(text, F.lit(""))).alias("text"), lang)
    found = (rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram")
             .agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(found["lang"].to_pylist()))
    counts = np.full((max(1, len(names)), 1 << GRAM_BITS), 0.1)
    if names:
        order = {name: i for i, name in enumerate(names)}
        counts[[order[x] for x in found["lang"].to_pylist()], found["gram"].to_numpy()] += found["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(likelihood: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language per row and whether the language is part of the answer.

    ``likelihood`` has a line per word and a column per language, up to a
    factor per word; ``rows`` is each word's row, ascending.
    """
    langs = likelihood.shape[1]
    share = np.full((n_rows, langs), 1.0 / langs)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    there, words = rows[starts], np.diff(np.append(starts, len(rows)))
    for _ in range(ROUNDS):
        part = share[rows] * likelihood
        part /= part.sum(axis=1, keepdims=True)
        share[there] = np.add.reduceat(part, starts, axis=0) / words[:, None]
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    chosen, best, growing = rank == 0, np.full(n_rows, -np.inf), np.ones(n_rows, bool)
    for size in range(1, langs + 1):
        trial = np.where(rank < size, share + 1e-9, 0.0)
        trial /= trial.sum(axis=1, keepdims=True)
        fit = np.full(n_rows, -np.inf)
        fit[there] = np.add.reduceat(np.log((trial[rows] * likelihood).sum(axis=1)), starts) \
            - (size - 1) * np.log(words + 1)
        growing &= fit > best
        if not growing.any():
            break
        best = np.where(growing, fit, best)
        chosen[growing] = rank[growing] < size
    return share, chosen


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
                       languages: str = "languages") -> DataFrame:
    """``docs`` with an array ``languages`` of structs (lang, share), largest share first.

    Shares are those of the selected languages and sum to 1.  The array is
    empty for a null text, a text without a letter and an untrained model.
    """
    names, table = model
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def identify(texts: pa.Array) -> pa.Array:
        answers: list[list[dict]] = [[] for _ in range(len(texts))]
        texts = texts.fill_null("")
        for first, last in text_blocks(texts, BLOCK_VALUES // len(names)):
            code, words, rows = grams(texts, first, last)
            if not len(code):
                continue
            fit = np.add.reduceat(sent.value[code], words, axis=0).astype(np.float64)
            fit = np.exp(fit - fit.max(axis=1, keepdims=True)) + 1e-12
            share, chosen = mixtures(fit, rows - first, last - first)
            share = np.where(chosen, share, 0.0)
            share /= share.sum(axis=1, keepdims=True)
            for row in np.unique(rows):
                own = share[row - first]
                answers[row] = [{"lang": names[k], "share": float(own[k])}
                                for k in np.argsort(-own, kind="stable") if chosen[row - first, k]]
        return pa.array(answers, kind)

    nothing = F.array().cast("array<struct<lang:string,share:double>>")
    if not names:
        return docs.withColumn(languages, nothing)
    lettered: Column = F.when(F.col(text).rlike(r"\p{L}"), F.lower(text))
    return docs.withColumn(languages, F.arrow_udf(identify, "array<struct<lang:string,share:double>>")(lettered))
