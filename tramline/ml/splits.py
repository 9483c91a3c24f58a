"""Reproducible sampling and hold-out by hashing row values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 53


def unit_hash(salt: str, columns: list[str]) -> Column:
    """A value in [0, 1) that depends only on the row's values and ``salt``."""
    h = F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def sample_and_split(df: DataFrame, fraction: float = 1.0, test_size: float = 0.2,
                     salt: str = "tramline", ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keep each row with probability ``fraction`` and mark it 'test' with probability ``test_size``.

    The choice hashes the row's own values, so reruns and any partitioning
    give the same split and identical rows fall on the same side.  Columns that
    a model or a floating-point mean fills can differ in the last digits
    between runs; name them in ``ignore``.
    """
    cols = [c for c in df.columns if c not in ignore]
    kept = df.where(unit_hash(f"{salt}:keep", cols) < F.lit(fraction)) if fraction < 1.0 else df
    return kept.withColumn("split", F.when(unit_hash(f"{salt}:test", cols) < F.lit(test_size), F.lit("test"))
                           .otherwise(F.lit("train")))
