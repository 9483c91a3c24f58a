"""Fitted models: laws they must satisfy, and identical predictions after save and load."""

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tramline.ml import delay_model, traffic_model
from tramline.operators import traffic
from tramline.plans.delays import Delays


@pytest.fixture(scope="module")
def delays(spark, sf_small):
    return Delays.of(spark, sf_small)


def test_site_axes_match_numpy(delays):
    hours = delays.site_hours()
    fit = traffic.fit_position_axes(hours)
    pts = np.array([(r.lat, r.lon) for r in hours.select("lat", "lon").collect()])
    cov = np.cov(pts.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    first = vecs[:, np.argmax(vals)]
    first = first if first[np.argmax(np.abs(first))] > 0 else -first
    assert np.allclose(fit["axes"][0], first, atol=1e-9)
    assert np.isclose(fit["mean_lat"], pts[:, 0].mean()) and np.isclose(fit["mean_lon"], pts[:, 1].mean())
    for ax in fit["axes"]:
        assert abs(ax[int(np.argmax(np.abs(ax)))]) == max(abs(ax[0]), abs(ax[1])) and ax[int(np.argmax(np.abs(ax)))] > 0


def test_traffic_model_laws_and_reload(spark, delays):
    hours = delays.site_hours()
    train = hours.where(F.col("day") < 25)
    test = hours.where(F.col("day") >= 25)
    model = traffic_model.fit_traffic_model(train)
    scored = model.transform(test).select("avg_vol", "prediction").cache()
    lo, hi, mean = train.agg(F.min("avg_vol"), F.max("avg_vol"), F.avg("avg_vol")).first()
    plo, phi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= plo and phi <= hi + 1e-9
    mse, base = scored.agg(F.avg((F.col("avg_vol") - F.col("prediction")) ** 2),
                           F.avg((F.col("avg_vol") - F.lit(mean)) ** 2)).first()
    assert mse < base
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/traffic"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select("prediction").collect()
    assert [r.prediction for r in again] == [r.prediction for r in model.transform(test).select("prediction").collect()]


def test_cluster_laws(delays):
    rows = traffic_model.cluster_sites(delays.site_hours()).collect()
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in rows}
    for c, (la, lo) in centres.items():
        members = [r for r in rows if r.cluster == c]
        assert members
        assert abs(la - np.mean([m.lat for m in members])) < 1e-6 and abs(lo - np.mean([m.lon for m in members])) < 1e-6
    for r in rows:
        d = {c: (r.lat - la) ** 2 + (r.lon - lo) ** 2 for c, (la, lo) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-12


def test_delay_model_beats_mean_and_reloads(spark, delays):
    split = delays.split()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = delay_model.fit_delay_model(train, delays.site_fit(), delay_model.gbt(rounds=20))
    scored = model.transform(test).select("arrival", "prediction").cache()
    mean = train.agg(F.avg("arrival")).first()[0]
    mae, base = scored.agg(F.avg(F.abs(F.col("arrival") - F.col("prediction"))),
                           F.avg(F.abs(F.col("arrival") - F.lit(mean)))).first()
    assert mae < base
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/delay"
    model.write().overwrite().save(path)
    a = [r.prediction for r in model.transform(test).select("prediction").collect()]
    b = [r.prediction for r in PipelineModel.load(path).transform(test).select("prediction").collect()]
    assert a == b
    assert len(delay_model.DELAY_FEATURES) == 28


class Recorder:
    """Stands in for the boosted trees and keeps the rows it is given to fit."""

    def fit(self, rows):
        self.sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        return SQLTransformer(statement="SELECT * FROM __THIS__")


def test_model_rows_from_one_partition_are_dealt_over_all_cores(spark):
    train = spark.range(0, 400, 1, 1).selectExpr(
        "concat('r', id % 3) AS route_id", "'s' AS stop_id", "20240318 AS start_date", "'07:00:00' AS start_time",
        "'07:10:00' AS arrival_time", "timestamp_seconds(1710745200 + id) AS timestamp", "int(id % 9) AS stop_sequence",
        "0 AS direction", "0 AS arr_dow", "7 AS arr_hour", "double(id % 11) AS arrival", "double(id) AS shape_dist_traveled",
        "double(id % 5) AS shape_dist_between", "53.0 + id / 1000 AS lat", "-6.0D AS lon", "90.0D AS direction_angle",
        "double(id % 7) AS arrival_mean", "double(id % 13) AS p_mean_vol")
    recorder = Recorder()
    delay_model.fit_delay_model(train, {"mean_lat": 53.0, "mean_lon": -6.0, "axes": [(1.0, 0.0), (0.0, 1.0)]}, recorder)
    assert sum(recorder.sizes) == 400
    assert len(recorder.sizes) == spark.sparkContext.defaultParallelism and min(recorder.sizes) > 0
