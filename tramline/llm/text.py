"""Words, lines and stored intermediate tables shared by the text operators.

A word is a maximal run of characters other than space and the five ASCII
control characters from tab to carriage return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order: what array code needs instead of the strings."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and row offsets (starting at 0) of an Arrow list column; null rows are empty."""
    if column.null_count:
        column = pa.array(column.to_pylist(), type=column.type).fill_null([])
    offsets = column.offsets.to_numpy()
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
    return values, (offsets - offsets[0]).astype(np.int64)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's values; empty rows sum to 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def written(df: DataFrame) -> DataFrame:
    """``df`` saved as Parquet in a new folder of the shared checkpoint folder, and read back.

    Later steps then restart from files that every executor sees, whichever
    executor is lost, and do not repeat the work that made them.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark)}/tramline-text/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_blocks(offsets: np.ndarray, most: int = 1 << 20) -> list[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` values each, so array code works in bounded memory."""
    blocks, at, rows = [], 0, len(offsets) - 1
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        blocks.append((at, min(end, rows)))
        at = blocks[-1][1]
    return blocks


def text_blocks(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes each of a string column without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, min(end, len(texts))
        at = end


def utf8(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of rows ``first`` to ``last`` one after the other, and where each row ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset + first:texts.offset + last + 1]
    return (np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]],
            offsets[1:].astype(np.int64) - offsets[0])


def runs_of(data: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes marked in ``inside``, none across rows: strings, their rows and where they start."""
    row_start = np.zeros(len(data) + 1, bool)
    row_start[0], row_start[ends] = True, True
    starts = np.flatnonzero(inside & (row_start[:-1] | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (row_start[1:] | ~np.append(inside[1:], False))) + 1
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return found, np.searchsorted(ends, starts, side="right"), starts


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str, share: int = 1000) -> DataFrame:
    """``rows`` joined with ``lookup``, which has a row per ``key`` and the number of ``rows`` with it in ``count``.

    Keys of more than one row in ``share`` are fewer than ``share``, whatever
    the input, and are broadcast; so no task gets all rows of a frequent key.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > total / share
    hot, rest = lookup.where(often).drop(count), lookup.where(~often).drop(count)
    return (rows.join(F.broadcast(hot), key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)))
