"""Quality rules applied as a cascade that stops at the first failure.

Rules are SQL conditions under which a document fails.  Their cost and the
share of documents they reject are measured on a sample; the full pass then
tries them in order of rejections per second, and a document that one rule
rejects is not shown to the next.  The order changes how fast the pass is and
which rule is named first, not which documents are kept.

Toxic words are learned for each language from labelled documents, next to a
short fixed list that holds without labels.  Only learning uses a sample, of
about ``LABEL_ROWS`` documents per language and label; the rules see every
document.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.llm.text import BLANKS, flat, row_blocks, word_hashes, words

WINDOW = 8
SAMPLE_ROWS = 2000
LABEL_ROWS = 2000
TERM = r"[\p{L}\p{M}\p{N}]+"
TERM_SHARE, TERM_LIFT, TERM_DOCS = 0.05, 20, 3
TOXIC_FROM = 2
RULES = {
    "symbols": "n_symbols > 0.3 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * n_lines",
    "word length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "exclamations": "5 * (length({text}) - length(translate({text}, '!', ''))) > n_words",
    "capitals": "2 * (length({text}) - length(regexp_replace({text}, '\\\\p{{Lu}}+', ''))) > word_chars",
    "few letters": "2 * (length({text}) - length(regexp_replace({text}, '\\\\p{{L}}+', ''))) < word_chars",
    "insults": "size(regexp_extract_all(lower({text}), '{insults}', 0)) >= {toxic_from}",
}
INSULTS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting",
           "imbecile", "filthy", "retard", "bastard", "bitch", "asshole", "whore", "slut", "pig")


def repeated_window_words(hashes: pa.Array) -> pa.Array:
    """How many words of each text lie in a window of 8 words that the text holds twice or more."""
    values, offsets = flat(hashes)
    found = np.zeros(len(offsets) - 1, np.int64)
    for first, last in row_blocks(offsets):
        ends = offsets[first:last + 1] - offsets[first]
        own = values[offsets[first]:offsets[last]].view(np.uint64)
        rows = np.repeat(np.arange(last - first), np.diff(ends))
        n = len(own) - WINDOW + 1
        if n < 1:
            continue
        window = rows[:n].astype(np.uint64)
        for k in range(WINDOW):
            window = (window ^ own[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        inside = np.flatnonzero(rows[:n] == rows[WINDOW - 1:])
        _, which, counts = np.unique(window[inside], return_inverse=True, return_counts=True)
        starts = inside[counts[which] > 1]
        change = np.zeros(len(own) + 1, np.int64)
        change[starts] += 1
        change[starts + WINDOW] -= 1
        np.add.at(found, first + rows[np.cumsum(change[:-1]) > 0], 1)
    return pa.array(found)


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules use; all are 0 for a null text, but for its one empty line."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.char_length(F.translate(text, chars, ""))
    full = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = {
        "n_words": F.size(words(text)),
        "word_chars": without(BLANKS),
        "n_symbols": F.char_length(text) - without("#*$%&|<>"),
        "n_lines": F.size(F.split(text, "\n", -1)),
        "n_dup_lines": F.size(full) - F.size(F.array_distinct(full)),
    }
    return {name: c.cast("long") for name, c in counts.items()} | {
        "n_repeat_words": F.arrow_udf(repeated_window_words, "long")(word_hashes(text))}


def toxic_terms(docs: DataFrame, labels: DataFrame, text: str = "text", lang: str = "lang",
                label_rows: int = LABEL_ROWS) -> dict[str | None, list[str]]:
    """For each language, the words that mark its toxic documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); the worst label of a
    repeated id counts.  A term is in 5% and at least 3 of a language's toxic
    documents, and 20 times as often there as in its others.  Near copies
    mostly share their smallest hash of three words in a row and then count
    once, so the words of a text that was copied often do not become terms.
    Documents without a language are a group of their own.  A language with
    very few toxic labels may get no terms.
    """
    worst = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    group = F.struct(F.col(lang).isNull().alias("missing"), F.coalesce(F.col(lang), F.lit("")).alias("name"))
    labelled = docs.select("doc_id", group.alias("lang")).join(worst, "doc_id")
    sizes = labelled.groupBy("lang", "toxic").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(sizes), ["lang", "toxic"]).where(draw * F.col("n") < label_rows).select(
        "doc_id", "toxic").distinct()
    found = docs.select("doc_id", group.alias("lang"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "lang", "toxic", F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0).alias("terms"))
    at = lambda i: F.coalesce(F.get("terms", i), F.lit(""))
    first = F.array_min(F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("terms") - 3)),
                                    lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2))))
    texts = found.where(F.size("terms") > 0).groupBy("lang", "toxic", first.alias("first")).agg(
        F.min(F.struct("doc_id", F.array_distinct("terms").alias("terms"))).alias("one")).persist()
    counts = [F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("others")]
    totals = texts.groupBy("lang").agg(*counts).select("lang", F.col("bad").alias("all_bad"), F.col("others").alias("all_others"))
    rows = (texts.select("lang", "toxic", F.explode("one.terms").alias("term")).groupBy("lang", "term").agg(*counts)
            .join(F.broadcast(totals), "lang")
            .where((F.col("bad") >= F.greatest(F.lit(TERM_DOCS), TERM_SHARE * F.col("all_bad")))
                   & (F.col("bad") / F.col("all_bad") >= TERM_LIFT * (F.col("others") + 0.5) / (F.col("all_others") + 1)))
            .select("lang", "term").collect())
    texts.unpersist()
    terms: dict[str | None, list[str]] = {}
    for row in sorted(rows, key=lambda r: r.term):
        terms.setdefault(None if row.lang.missing else row.lang.name, []).append(row.term)
    return terms


def has_terms(text: Column, lang: Column, terms: dict[str | None, list[str]]) -> Column:
    """Whether a text has two or more words, repeats included, among the terms of its language."""
    failed = F.when(F.lit(False), F.lit(False))
    for name, own in terms.items():
        found = F.filter(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0), lambda word: word.isin(own))
        failed = failed.when(lang.eqNullSafe(F.lit(name)), F.size(found) >= TOXIC_FROM)
    return failed.otherwise(F.lit(False))


def measured_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a cached ``sample``, best first."""
    def seconds(column: Column) -> tuple[float, float]:
        start = time.perf_counter()
        share = sample.agg(F.avg(column)).first()[0] or 0.0
        return time.perf_counter() - start, share

    seconds(F.lit(0.0))
    idle = seconds(F.lit(0.0))[0]
    gains = {}
    for name, rule in rules.items():
        cost, share = seconds(F.coalesce(rule, F.lit(False)).cast("double"))
        gains[name] = share / max(cost - idle, 0.001)
    return sorted(gains, key=lambda name: -gains[name])


def apply_rules(docs: DataFrame, text: str = "text", rules: dict[str, str] | None = None,
                sample_rows: int = SAMPLE_ROWS, terms: dict[str | None, list[str]] | None = None,
                lang: str = "lang") -> DataFrame:
    """``docs`` with the columns of ``measures``, ``base_failed``, ``failed_rule`` and ``kept``.

    ``base_failed`` marks texts under 20 words and texts of which more than 30%
    of the words lie in repeated windows; the cascade is for the others.
    ``failed_rule`` names the rule that rejected a text (null: none).  A null or
    empty text fails the base.  Added columns replace columns of the same names.
    With ``terms`` (see ``toxic_terms``) the cascade has a rule for the toxic
    words of each document's language.
    """
    rules = {name: F.expr(rule.format(text=f"`{text}`", insults=rf"\\b({'|'.join(INSULTS)})\\b", toxic_from=TOXIC_FROM))
             for name, rule in (rules or RULES).items()}
    if terms:
        rules["toxic terms"] = has_terms(F.col(text), F.col(lang), terms)
    counted = docs.withColumns(measures(F.col(text))).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    rows = docs.count()
    sample = (docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=7).withColumns(measures(F.col(text)))
              .where((F.col("n_words") >= 20) & (100 * F.col("n_repeat_words") <= 30 * F.col("n_words"))).persist())
    failed = F.when(F.col("base_failed"), F.lit("base"))
    for name in measured_order(sample, rules):
        failed = failed.when(rules[name], F.lit(name))
    sample.unpersist()
    return counted.withColumn("failed_rule", failed).withColumn("kept", F.col("failed_rule").isNull())
