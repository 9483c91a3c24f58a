"""Traffic volume model and site clusters.

The model predicts a site's hourly average volume from its position on the
principal axes of the site positions and from cyclic hour and weekday.  The
fitted axes travel inside the saved pipeline as a SQL stage, so bus-stop
positions are transformed with exactly the fit made on traffic sites.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.cycles import cycle_sql
from tramline.operators.traffic import fit_position_axes, position_axes_sql

TRAFFIC_FEATURES = ["pc1", "pc2", "hour_x", "hour_y", "dow_x", "dow_y"]
TRAFFIC_TREES = 168
TRAFFIC_SEED = 42


def traffic_feature_stages(fit: dict) -> list:
    """Stages turning (lat, lon, hour, dow) into the six traffic features."""
    return [SQLTransformer(statement=position_axes_sql(fit)),
            SQLTransformer(statement=f"SELECT *, {cycle_sql('hour', 24)}, {cycle_sql('dow', 7)} FROM __THIS__"),
            VectorAssembler(inputCols=TRAFFIC_FEATURES, outputCol="traffic_features")]


def fit_traffic_model(hours: DataFrame, trees: int = TRAFFIC_TREES, seed: int = TRAFFIC_SEED) -> PipelineModel:
    """Random forest of avg_vol on position axes and cyclic hour and weekday, fitted on ``hours``."""
    fit = fit_position_axes(hours)
    forest = RandomForestRegressor(numTrees=trees, seed=seed, labelCol="avg_vol", featuresCol="traffic_features",
                                   predictionCol="prediction")
    return Pipeline(stages=traffic_feature_stages(fit) + [forest]).fit(
        hours.withColumn("avg_vol", F.col("avg_vol").cast("double")))


def predict_volume(model: PipelineModel, rows: DataFrame, lat: str, lon: str, hour: str, dow: str,
                   output: str = "p_avg_vol") -> DataFrame:
    """Add the model's predicted volume to ``rows``.

    The model runs once per distinct (lat, lon, hour, dow) and the result is
    joined back, so equal inputs get equal predictions.
    """
    keys = rows.select(F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(hour).alias("hour"),
                       F.col(dow).alias("dow")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("hour").isNotNull()
        & F.col("dow").isNotNull()).distinct()
    scored = model.transform(keys).select(
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("hour").alias("_hour"),
        F.col("dow").alias("_dow"), F.col("prediction").alias(output))
    cond = [rows[lat] == scored["_lat"], rows[lon] == scored["_lon"], rows[hour] == scored["_hour"],
            rows[dow] == scored["_dow"]]
    return rows.join(scored, cond, "left").drop("_lat", "_lon", "_hour", "_dow")


def cluster_sites(hours: DataFrame, k: int = 5, seed: int = 1, tolerance: float = 1e-7) -> DataFrame:
    """K-means of the distinct traffic sites on (lat, lon), with each cluster's centre.

    k is lowered to the number of distinct positions when there are fewer.
    Iteration ends when no centre moves by more than ``tolerance`` degrees.
    Centres are recomputed as the mean of their assigned sites.
    """
    sites = hours.select("site", "lat", "lon").distinct()
    positions = sites.select("lat", "lon").distinct().count()
    k = max(1, min(k, positions))
    assembled = VectorAssembler(inputCols=["lat", "lon"], outputCol="xy").transform(sites)
    model = KMeans(k=k, seed=seed, maxIter=1_000_000, tol=tolerance, featuresCol="xy", predictionCol="cluster").fit(assembled)
    labelled = model.transform(assembled).select("site", "lat", "lon", F.col("cluster").cast("int").alias("cluster"))
    centres = labelled.groupBy("cluster").agg(F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))
    return labelled.join(centres, "cluster").select("site", "lat", "lon", "cluster", "center_lat", "center_lon")
