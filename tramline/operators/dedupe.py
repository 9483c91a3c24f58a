"""First-row-wins deduplication of raw timetable rows.

Within one feed and file the line that comes first wins; later lines with the
same raw key are dropped.  Both operators aggregate rather than rank in a
window, so a key repeated millions of times collapses in the map-side partial
aggregate instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("feed_path",)


def first_rows(raw: DataFrame, key: Sequence[str], order: str = "row_num") -> DataFrame:
    """The lowest-``order`` row per feed and raw key (null keys equal)."""
    groups = [*GROUP, *key]
    rest = [c for c in raw.columns if c not in groups]
    return (raw.groupBy(*groups)
            .agg(F.min_by(F.struct(*rest), F.col(order)).alias("_w"))
            .select(*groups, *[F.col(f"_w.{c}").alias(c) for c in rest])
            .select(*raw.columns))


def repeated_rows(raw: DataFrame, key: Sequence[str], file: str) -> DataFrame:
    """Rows dropped by :func:`first_rows`, each with the winning row number.

    Columns: feed_path, file, row_num, key_text ('|'-joined key, null as ''),
    winner_row_num.
    """
    groups = [*GROUP, *key]
    renamed = {c: f"_w_{i}" for i, c in enumerate(groups)}
    # Only keys that repeat take part in the join, so its build side is the
    # (usually small) set of repeated keys rather than every key.
    winners = (raw.groupBy(*groups).agg(F.min("row_num").alias("winner_row_num"), F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1)
               .select(*[F.col(c).alias(renamed[c]) for c in groups], "winner_row_num"))
    cond = [F.col(c).eqNullSafe(F.col(renamed[c])) for c in groups]
    key_text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key])
    return (raw.join(winners, cond, "inner")
            .where(F.col("row_num") > F.col("winner_row_num"))
            .select("feed_path", F.lit(file).alias("file"), "row_num",
                    key_text.alias("key_text"), "winner_row_num"))
