"""Road traffic: detector counts rolled up to site-hours, site geometry features.

Detector rows are the largest input; a few junctions hold a large share of
them.  The roll-up groups on (site, hour), so a hot site spreads over its
hours, and the partial aggregate collapses the ~31 detectors of a site-hour
before the shuffle.  It sums numbers only, which Spark does in a hash table; a
site's texts join the finished sums, so detector rows are never sorted.  How the
site list is joined is left to adaptive execution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.cycles import cycle_x, cycle_y

NUMERIC_VOLUME_COLUMNS = ["site", "detector", "sum_volume", "avg_volume", "weighted_avg", "weighted_var",
                          "weighted_std_dev"]


def site_hours(volumes: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site and hour end with summed counts, site position and calendar parts.

    Sites with a null id become site 0.  Volume rows count once for every site
    row with their id (a site listed twice doubles its sums).  Rows at position
    (0, 0) are dropped, then rows with a null among the used columns.  avg_vol is
    the sum of the detectors' average volumes.  An hour end in another format
    has no calendar parts.
    """
    at_origin = F.coalesce((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(False))
    s = (sites.select(F.coalesce(F.col("site_id"), F.lit(0)).alias("_site"),
                      F.col("site_description_lower").alias("site_desc"), F.col("region").alias("s_region"),
                      "lat", "lon")
         .where(~at_origin).dropna(subset=["lat", "lon", "site_desc", "s_region"])
         .groupBy("_site").agg(F.min(F.struct("site_desc", "s_region", "lat", "lon")).alias("a"),
                               F.count(F.lit(1)).alias("_times")))
    v = (volumes.select("end_time", "site", "sum_volume", "avg_volume").dropna()
         .groupBy("site", "end_time").agg(F.sum("sum_volume").alias("sum_vol"), F.sum("avg_volume").alias("avg_vol")))
    rolled = v.join(s, v["site"] == s["_site"]).select(
        "site", "end_time", (F.col("sum_vol") * F.col("_times")).cast("bigint").alias("sum_vol"),
        (F.col("avg_vol") * F.col("_times")).cast("bigint").alias("avg_vol"), "a")
    t = F.try_to_timestamp(F.col("end_time"), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    return rolled.select(
        "site", "end_time", "sum_vol", "avg_vol", F.col("a.lat").alias("lat"), F.col("a.lon").alias("lon"),
        F.col("a.site_desc").alias("site_desc"), F.col("a.s_region").alias("region"),
        F.weekday(t).alias("dow"), F.hour(t).alias("hour"), F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"))


def volume_column_summary(volumes: DataFrame, columns: list[str] = NUMERIC_VOLUME_COLUMNS) -> DataFrame:
    """Count, missing, mean, sample deviation, minimum and maximum of each numeric column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.sum(F.isnull(v).cast("long")).alias(f"{c}__missing"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    one = volumes.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__missing").alias("missing"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max")) for c in columns]))
    return one.select(rows.alias("r")).select("r.*")


def encode_cycles(hours: DataFrame) -> DataFrame:
    """Cyclic encodings of hour of day and weekday."""
    return hours.select("site", "end_time", cycle_x("hour", 24).alias("hour_x"), cycle_y("hour", 24).alias("hour_y"),
                        cycle_x("dow", 7).alias("dow_x"), cycle_y("dow", 7).alias("dow_y"))


def fit_position_axes(rows: DataFrame, lat: str = "lat", lon: str = "lon") -> dict:
    """Centre and principal axes of (lat, lon) over ``rows``.

    One aggregate computes the means and the 2x2 covariance; the axes are its
    unit eigenvectors, the larger eigenvalue's first, each signed so that its
    larger-magnitude component is positive.
    """
    m = rows.agg(F.avg(lat).alias("mlat"), F.avg(lon).alias("mlon"), F.var_pop(lat).alias("vlat"),
                 F.var_pop(lon).alias("vlon"), F.covar_pop(lat, lon).alias("c")).first()
    cov = np.array([[m["vlat"] or 0.0, m["c"] or 0.0], [m["c"] or 0.0, m["vlon"] or 0.0]])
    values, vectors = np.linalg.eigh(cov)
    axes = []
    for i in np.argsort(values)[::-1]:
        v = vectors[:, i]
        if abs(v[1]) > abs(v[0]):
            v = v if v[1] > 0 else -v
        else:
            v = v if v[0] > 0 else -v
        axes.append((float(v[0]), float(v[1])))
    return {"mean_lat": float(m["mlat"]), "mean_lon": float(m["mlon"]), "axes": axes}


def position_axes_sql(fit: dict, lat: str = "lat", lon: str = "lon") -> str:
    """SQLTransformer statement adding pc1 and pc2 for a fitted centre and axes."""
    (a1, b1), (a2, b2) = fit["axes"]
    dl = f"({lat} - ({fit['mean_lat']!r}))"
    dn = f"({lon} - ({fit['mean_lon']!r}))"
    return (f"SELECT *, {dl} * ({a1!r}) + {dn} * ({b1!r}) AS pc1, "
            f"{dl} * ({a2!r}) + {dn} * ({b2!r}) AS pc2 FROM __THIS__")


def site_positions(hours: DataFrame, fit: dict) -> DataFrame:
    """Distinct sites with their coordinates on the fitted axes."""
    (a1, b1), (a2, b2) = fit["axes"]
    dl = F.col("lat") - F.lit(fit["mean_lat"])
    dn = F.col("lon") - F.lit(fit["mean_lon"])
    return (hours.select("site", "lat", "lon").distinct()
            .select("site", "lat", "lon", (dl * a1 + dn * b1).alias("pc1"), (dl * a2 + dn * b2).alias("pc2")))
