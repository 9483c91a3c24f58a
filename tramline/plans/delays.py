"""Delay history, traffic and prediction jobs.

The chain, each step staged under the staging folder and reused on rerun:
update history -> schedule profile -> matched observations -> observations
with predicted traffic -> training table -> fitted models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.ml import delay_model, traffic_model
from tramline.ml.metrics import regression_metrics
from tramline.ml.splits import sample_and_split
from tramline.operators import history, realtime, traffic
from tramline.operators.ranking import global_positions
from tramline.functions.text import parse_gtfs_date
from tramline.plans.realtime import Realtime, live_departure_board_job, local_wall_clock
from tramline.plans.workspace import Workspace, path_exists, run_concurrently
from tramline.sources.catalog import SITE_TABLE, VOLUME_TABLE

TRAINING_COLUMNS = ["route_id", "stop_id", "start_date", "start_time", "arrival_time", "timestamp", "stop_sequence",
                    "direction", "arr_dow", "arr_hour", "arrival", "shape_dist_traveled", "shape_dist_between",
                    "lat", "lon", "direction_angle", "arrival_mean", "p_mean_vol"]
COMPUTED = ("arrival_mean", "p_mean_vol")
TRAFFIC_TRAIN_DAYS_BELOW = 25


class Delays:
    """The staged delay-history chain of one folder of raw tables."""

    def __init__(self, rt: Realtime):
        self.rt = rt
        self.tt = rt.tt
        self.ws: Workspace = rt.ws
        self.spark = self.ws.spark

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Delays":
        return cls(Realtime.of(spark, source_dir))

    # timetable side
    def profile(self) -> DataFrame:
        tt = self.tt
        return self.ws.staged("history/profile", lambda: history.schedule_profile(
            tt.stop_times(), tt.trips(), tt.stops(), tt.routes(), tt.services()))

    # realtime side
    def observations(self) -> DataFrame:
        def build() -> DataFrame:
            updates, profile = run_concurrently([self.rt.updates, self.profile])
            return history.delay_observations(updates, profile)
        return self.ws.staged("history/observations", build)

    def calendared(self) -> DataFrame:
        return history.arrival_parts(self.observations())

    def history_means(self) -> DataFrame:
        return self.ws.staged("history/means", lambda: history.delay_history_means(self.calendared()))

    # traffic side
    def site_hours(self) -> DataFrame:
        return self.ws.staged("traffic/site_hours", lambda: traffic.site_hours(
            self.ws.raw(VOLUME_TABLE), self.ws.raw(SITE_TABLE)))

    def site_fit(self) -> dict:
        return traffic.fit_position_axes(self.site_hours())

    def model(self, name: str, fit) -> PipelineModel:
        """A saved pipeline, fitted by ``fit`` unless already saved."""
        path = self.ws.path(f"models/{name}")
        if path_exists(self.spark, f"{path}/metadata"):
            return PipelineModel.load(path)
        m = fit()
        m.write().overwrite().save(path)
        return PipelineModel.load(path)

    def traffic_model(self) -> PipelineModel:
        return self.model("traffic", lambda: traffic_model.fit_traffic_model(self.site_hours()))

    def observations_with_traffic(self) -> DataFrame:
        def build() -> DataFrame:
            _, model = run_concurrently([self.observations, self.traffic_model])
            return traffic_model.predict_volume(model, self.calendared(), "lat", "lon", "arr_hour", "arr_dow")
        return self.ws.staged("history/observations_traffic", build)

    def training_history(self) -> DataFrame:
        """Per history key: mean arrival minutes and mean predicted volume of rows within limits."""
        def build():
            rows = history.within_limits(self.observations_with_traffic())
            return rows.groupBy(*history.HISTORY_KEYS).agg(
                F.avg(F.col("arrival") / 60.0).alias("arrival_mean"), F.avg("p_avg_vol").alias("p_mean_vol"))
        return self.ws.staged("history/training_history", build)

    def training(self) -> DataFrame:
        def build():
            rows = history.within_limits(self.observations_with_traffic()).withColumn(
                "arrival", F.col("arrival") / 60.0)
            joined = rows.join(self.training_history(), history.HISTORY_KEYS, "left")
            return joined.withColumn("start_date", F.col("start_date").try_cast("int")).select(*TRAINING_COLUMNS)
        return self.ws.staged("history/training", build)

    def split(self) -> DataFrame:
        return sample_and_split(self.training(), 1.0, 0.2, ignore=COMPUTED)

    def delay_model(self) -> PipelineModel:
        def fit():
            train = self.split().where(F.col("split") == "train").drop("split")
            return delay_model.fit_delay_model(train, self.site_fit())
        return self.model("delay", fit)


def schedule_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled stop with the attributes delay matching and modelling need."""
    return Delays.of(spark, source_dir).profile()


def delay_observations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct delay reports matched to their scheduled stops."""
    return Delays.of(spark, source_dir).observations()


def unmatched_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reports that match no scheduled stop, for data-quality review."""
    d = Delays.of(spark, source_dir)
    return history.unmatched_updates(d.rt.updates(), d.profile())


def arrival_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday and time of day of each observation's scheduled arrival."""
    return history.arrival_calendar(Delays.of(spark, source_dir).calendared())


def classify_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observation labelled late, on time or early."""
    return history.classify_delay(Delays.of(spark, source_dir).observations())


def delay_history_means_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay per route, stop, weekday, hour, direction and sequence."""
    return Delays.of(spark, source_dir).history_means()


def trip_stop_means_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay per timetable trip, stop and weekday."""
    return history.trip_stop_means(Delays.of(spark, source_dir).calendared())


def trip_run_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per realtime trip run and stop summarising its reports."""
    return history.trip_run_summary(Realtime.of(spark, source_dir).updates())


def delay_along_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How delay builds along each trip run."""
    return history.delay_along_trip(Realtime.of(spark, source_dir).updates())


def delay_histogram_job(spark: SparkSession, source_dir: str, width: int = 60) -> DataFrame:
    """Bin counts of arrival and departure delay."""
    return history.delay_histogram(Realtime.of(spark, source_dir).updates(), width)


def delay_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per route over the whole history."""
    return history.delay_quantiles(Realtime.of(spark, source_dir).updates())


def trip_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations per scheduled trip and whether realtime data covers it."""
    d = Delays.of(spark, source_dir)
    return history.trip_coverage(d.profile(), d.observations())


def trip_id_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapes of timetable trip ids: part counts and variant codes."""
    return history.trip_id_audit(Workspace(spark, source_dir).raw("gtfs_trips"))


def stop_spacing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metres between consecutive stops on the European grid, and each trip's span."""
    return history.stop_spacing(Delays.of(spark, source_dir).profile())


def locate_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay reports with the coordinates of their stops."""
    rt = Realtime.of(spark, source_dir)
    return history.locate_updates(rt.updates(), rt.tt.stops())


def traffic_site_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detector counts rolled up to one row per site and hour."""
    return Delays.of(spark, source_dir).site_hours()


def volume_column_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of each numeric traffic column."""
    return traffic.volume_column_summary(Workspace(spark, source_dir).raw(VOLUME_TABLE))


def site_pca_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic sites on the two principal axes of their positions."""
    d = Delays.of(spark, source_dir)
    return traffic.site_positions(d.site_hours(), d.site_fit())


def encode_cycles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cyclic encodings of hour and weekday of every site-hour."""
    return traffic.encode_cycles(Delays.of(spark, source_dir).site_hours())


def train_traffic_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the traffic model on days before the 25th and score the later days.

    The evaluation model is saved with its feature stages; the production
    model, trained on every row, is fitted and saved too.
    """
    d = Delays.of(spark, source_dir)
    hours = d.site_hours()
    train = hours.where(F.col("day") < TRAFFIC_TRAIN_DAYS_BELOW)
    test = hours.where(F.col("day") >= TRAFFIC_TRAIN_DAYS_BELOW)
    model, _ = run_concurrently([lambda: d.model("traffic_evaluation", lambda: traffic_model.fit_traffic_model(train)),
                                 d.traffic_model])
    return model.transform(test).select("site", "end_time", "avg_vol", "prediction")


def cluster_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic sites grouped into five clusters by position."""
    return traffic_model.cluster_sites(Delays.of(spark, source_dir).site_hours())


def observations_with_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations with the traffic model's predicted volume at their stop and time."""
    return Delays.of(spark, source_dir).observations_with_traffic().select(
        "trip_id", "route_id", "stop_id", "stop_sequence", "direction", "start_date", "start_time", "arrival",
        "departure", "timestamp", "arr_dow", "arr_hour", "p_avg_vol")


def delay_training_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival-delay training table."""
    return Delays.of(spark, source_dir).training()


def route_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alphabetical integer code of each route id seen in training; the table is saved."""
    d = Delays.of(spark, source_dir)
    routes = d.training().select("route_id").where(F.col("route_id").isNotNull()).distinct()
    return d.ws.staged("models/route_codes", lambda: global_positions(routes, ["route_id"], "code").select(
        "route_id", F.col("code").cast("int").alias("code")))


def standardize_means_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """z-scores of the historical mean delay over the training rows; m and s are saved."""
    d = Delays.of(spark, source_dir)
    rows = d.training()
    c = delay_model.scaling_constants(rows)
    stage = delay_model.SQLTransformer(statement=(
        f"SELECT *, {delay_model.zscore_sql('arrival_mean', c['m_a'], c['s_a'], 'arrival_mean_z')} FROM __THIS__"))
    stage.write().overwrite().save(d.ws.path("models/standardize_means"))
    return stage.transform(rows).select("route_id", "stop_id", "stop_sequence", "timestamp", "arrival_mean",
                                        "arrival_mean_z")


def rescale_distances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min-max scaled shape distances over the training rows; min and max are saved."""
    d = Delays.of(spark, source_dir)
    rows = d.training()
    c = delay_model.scaling_constants(rows)
    items = [delay_model.minmax_sql("shape_dist_traveled", c["lo_t"], c["hi_t"], "shape_dist_traveled_scaled"),
             delay_model.minmax_sql("shape_dist_between", c["lo_b"], c["hi_b"], "shape_dist_between_scaled")]
    stage = delay_model.SQLTransformer(statement=f"SELECT *, {', '.join(items)} FROM __THIS__")
    stage.write().overwrite().save(d.ws.path("models/rescale_distances"))
    return stage.transform(rows).select("route_id", "stop_id", "stop_sequence", "timestamp",
                                        "shape_dist_traveled_scaled", "shape_dist_between_scaled")


def sample_and_split_job(spark: SparkSession, source_dir: str, fraction: float = 1.0,
                         test_size: float = 0.2) -> DataFrame:
    """Reproducible sample and hold-out of the training rows."""
    rows = Delays.of(spark, source_dir).training()
    return sample_and_split(rows, fraction, test_size, ignore=COMPUTED).select(
        "route_id", "stop_id", "stop_sequence", "start_date", "timestamp", "split")


def train_delay_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the boosted-tree delay model on 'train' rows and score the 'test' rows."""
    d = Delays.of(spark, source_dir)
    model = d.delay_model()
    test = d.split().where(F.col("split") == "test").drop("split")
    return model.transform(test).select("route_id", "stop_id", "stop_sequence", "timestamp", "arrival",
                                        "prediction")


def blend_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-weight blend of the delay model and a shallower, slower-learning boosted model."""
    d = Delays.of(spark, source_dir)
    d.training()
    first, second = run_concurrently([d.delay_model, lambda: d.model("delay_second", lambda: delay_model.fit_delay_model(
        d.split().where(F.col("split") == "train").drop("split"), d.site_fit(),
        delay_model.gbt(rounds=100, step=0.1, depth=4, seed=7)))])
    test = d.split().where(F.col("split") == "test").drop("split")
    key = ["route_id", "stop_id", "stop_sequence", "timestamp", "arrival"]
    a = first.transform(test).select(*test.columns, F.col("prediction").alias("first"))
    b = second.transform(a)
    return b.select(*key, "first", F.col("prediction").alias("second")).withColumn(
        "blended", F.lit(0.5) * F.col("first") + F.lit(0.5) * F.col("second"))


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the historical-mean and zero baselines over the training rows."""
    rows = Delays.of(spark, source_dir).training()
    return regression_metrics(rows, "arrival", {"history_mean": "arrival_mean", "zero": F.lit(0.0)})


def delay_requests(updates: DataFrame) -> DataFrame:
    """Scoring requests from reports: the live delay truncated to whole minutes.

    ``request_id`` hashes the report's key, which is unique per report.
    """
    return (history.with_direction(updates)
            .select(F.xxhash64(*[F.col(c) for c in realtime.UPDATE_KEY]).alias("request_id"),
                    *realtime.UPDATE_KEY, "timestamp", "direction",
                    (F.col("arrival") / 60).cast("int").cast("double").alias("request_minutes")))


def score_requests(requests: DataFrame, profile: DataFrame, means: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted delay of each request that passes every lookup: request_id, predicted_minutes.

    Requests are matched to the profile as observations are (the smallest
    timetable trip wins), take the arrival's weekday and hour, inner-join the
    historical means and are scored.
    """
    prof = history._profile_side(profile)
    j = requests.join(prof, history._match_condition(requests, prof))
    day = parse_gtfs_date(F.col("start_date"))
    j = j.where(day.isNotNull() & F.coalesce(F.get(F.col("p_service_days"), F.weekday(day)), F.lit(False)))
    best = j.groupBy("request_id").agg(F.min(F.struct(
        "p_trip_id", "p_arrival_time", "p_shape_dist_traveled", "p_shape_dist_between", "p_lat", "p_lon",
        "p_direction_angle", "route_id", "stop_id", "stop_sequence", "direction", "start_date", "start_time",
        "timestamp", "request_minutes")).alias("p"))
    rows = best.select(
        "request_id", F.col("p.route_id").alias("route_id"), F.col("p.stop_id").alias("stop_id"),
        F.col("p.stop_sequence").alias("stop_sequence"), F.col("p.direction").alias("direction"),
        F.col("p.start_date").alias("start_date"), F.col("p.start_time").alias("start_time"),
        F.col("p.timestamp").alias("timestamp"), F.col("p.request_minutes").alias("arrival"),
        F.col("p.p_arrival_time").alias("arrival_time"),
        F.col("p.p_shape_dist_traveled").alias("shape_dist_traveled"),
        F.col("p.p_shape_dist_between").alias("shape_dist_between"),
        F.col("p.p_lat").alias("lat"), F.col("p.p_lon").alias("lon"),
        F.col("p.p_direction_angle").alias("direction_angle"))
    rows = history.arrival_parts(rows).drop("arr_minute", "arr_second")
    scored_in = rows.join(means, history.HISTORY_KEYS, "inner")
    return model.transform(scored_in).select("request_id", F.col("prediction").alias("predicted_minutes"))


def predict_delays(requests: DataFrame, profile: DataFrame, means: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per request with its predicted minutes and whole minutes in seconds (half to even).

    A request that misses any lookup gets nulls.
    """
    scored = score_requests(requests, profile, means, model)
    return (requests.join(scored, "request_id", "left")
            .select("route_id", "stop_id", "stop_sequence", "start_date", "start_time", "timestamp",
                    "predicted_minutes",
                    (F.bround("predicted_minutes", 0) * 60).cast("bigint").alias("predicted_seconds")))


def predict_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every report with a five-part trip id using the saved delay model."""
    d = Delays.of(spark, source_dir)
    model = d.delay_model()
    return predict_delays(delay_requests(d.rt.updates()), d.profile(), d.training_history(), model)


def board_requests(live: DataFrame, trip_updates: DataFrame, profile: DataFrame, as_of_utc, as_of_local) -> DataFrame:
    """Scoring requests for board rows that a realtime trip matches.

    Each realtime trip of the snapshot is matched, by the trip-id rules,
    only against the trips on each stop's board, and takes the first such row
    in board order (departure time, trip id, stop sequence).
    """
    rt_keys = trip_updates.select(realtime.trip_match_key(F.col("trip_id")).alias("k")).where(
        F.col("k").isNotNull()).distinct()
    keyed = live.withColumn("k", realtime.trip_match_key(F.col("trip_id")))
    firsts = (keyed.join(rt_keys, "k").groupBy("feed_path", "stop_id", "k")
              .agg(F.min(F.struct("departure_time", "trip_id", "stop_sequence")).alias("f"))
              .select("feed_path", "stop_id", F.col("f.trip_id").alias("trip_id"),
                      F.col("f.stop_sequence").alias("stop_sequence")).distinct())
    starts = profile.select("feed_path", "trip_id", F.col("stop_sequence").cast("int").alias("stop_sequence"),
                            "start_time")
    rows = (live.join(firsts, ["feed_path", "stop_id", "trip_id", "stop_sequence"], "left_semi")
            .join(starts, ["feed_path", "trip_id", "stop_sequence"], "left"))
    return rows.select(
        F.xxhash64("feed_path", "trip_id", "stop_sequence").alias("request_id"), "feed_path", "trip_id",
        "route_id", "stop_id", "stop_sequence",
        F.when(F.col("direction_id").isin("0", "1"), F.col("direction_id").cast("int")).alias("direction"),
        F.lit(as_of_local.strftime("%Y%m%d")).alias("start_date"), "start_time",
        F.timestamp_seconds(F.lit(int(as_of_utc))).alias("timestamp"),
        (F.col("arrival_delay") / 60).cast("int").cast("double").alias("request_minutes"))


def predicted_departure_board_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live board with both the realtime delay and the model's predicted delay."""
    d = Delays.of(spark, source_dir)
    header = d.rt.latest_header_time() or 0
    as_of_local = local_wall_clock(header)
    live = live_departure_board_job(spark, source_dir)
    trip_updates = realtime.latest_trip_updates(d.rt.parsed())
    requests = board_requests(live, trip_updates, d.profile(), header, as_of_local)
    scored = score_requests(requests, d.profile(), d.training_history(), d.delay_model())
    predicted = requests.join(scored, "request_id").select(
        "feed_path", "trip_id", "stop_sequence",
        (F.bround("predicted_minutes", 0) * 60).cast("bigint").alias("predicted_delay"))
    return (live.join(predicted, ["feed_path", "trip_id", "stop_sequence"], "left")
            .select("feed_path", "stop_id", "departure_time", "route_id", "stop_sequence", "trip_id",
                    "arrival_delay", "departure_delay", "predicted_delay"))
