"""Column helpers on small rows built here."""

import math

from pyspark.sql import functions as F

from tramline.functions import geo, ids, times


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_service_seconds(spark):
    cases = {"8:05:00": 29100, " 25:10:00": 90600, "7:30": 27000, "300": 300, "": None, "  ": None,
             "-5": None, "1:2:3:4": None, "abc": None, "06:00:00 ": 21600}
    for text, expected in cases.items():
        assert one(spark, times.service_seconds, text) == expected, text
    assert one(spark, times.service_seconds, None) is None


def test_service_time_invalid(spark):
    assert one(spark, times.service_time_invalid, "-5") is True
    assert one(spark, times.service_time_invalid, "1:2:3:4") is True
    assert one(spark, times.service_time_invalid, "") is False
    assert one(spark, times.service_time_invalid, None) is None or one(spark, times.service_time_invalid, None) is False
    assert one(spark, times.service_time_invalid, "24:10:00") is False


def test_time_text(spark):
    assert one(spark, times.hms, 90600, "int") == "25:10:00"
    assert one(spark, times.clock_hms, 90600, "int") == "01:10:00"
    assert one(spark, times.hms, 5, "int") == "00:00:05"
    assert one(spark, times.hms, None, "int") is None


def test_route_aliases(spark):
    assert one(spark, ids.canonical_route_id, "60-9-d12-1") == "60-9-b12-1"
    assert one(spark, ids.canonical_route_id, "60-9-ga2-1") == "60-9-gad-1"
    assert one(spark, ids.canonical_route_id, "60-9-gad-1") == "60-9-gad-1"
    assert one(spark, ids.canonical_route_id, "60-9") == "60-9"


def test_direction_from_trip_id(spark):
    assert one(spark, ids.direction_from_trip_id, "1.y2.72-1-b12-1.3.I") == 1
    assert one(spark, ids.direction_from_trip_id, "1.y2.72-1-b12-1.3.i") == 0
    assert one(spark, ids.direction_from_trip_id, "1.y2.72-1-b12-1.3.") == 0
    assert one(spark, ids.direction_from_trip_id, "1.y2.72-1-b12-1") is None


def test_laea_centre_and_scale(spark):
    df = spark.createDataFrame([(52.0, 10.0), (53.0, 10.0), (52.0, 11.0)], "lat double, lon double")
    x, y = geo.laea_europe(F.col("lat"), F.col("lon"))
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert math.isclose(rows[0].x, 4321000.0, abs_tol=1e-6) and math.isclose(rows[0].y, 3210000.0, abs_tol=1e-6)
    assert math.isclose(rows[1].x, 4321000.0, abs_tol=1e-6)
    assert 110_000 < rows[1].y - 3210000.0 < 112_500
    assert 68_000 < rows[2].x - 4321000.0 < 69_500


def test_planar_bearing(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, -1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.planar_bearing("a", "b", "c", "d")).collect()]
    assert got == [0.0, 90.0, -90.0]


def test_laea_matches_published_example(spark):
    # Worked example for ETRS89-LAEA in the EPSG guidance note on coordinate conversions:
    # 50 N, 5 E gives easting 3962799.45 m and northing 2999718.85 m.
    df = spark.createDataFrame([(50.0, 5.0)], "lat double, lon double")
    x, y = geo.laea_europe(F.col("lat"), F.col("lon"))
    row = df.select(x.alias("x"), y.alias("y")).first()
    assert abs(row.x - 3962799.45) < 0.01 and abs(row.y - 2999718.85) < 0.01


def python_service_seconds(text):
    """Plain-Python reading of a service time, for comparison."""
    if text is None:
        return None, False
    t = text.strip(" ")
    if t == "":
        return None, False
    parts = t.split(":")
    if 1 <= len(parts) <= 3 and all(p.isascii() and p.isdigit() for p in parts):
        nums = [int(p) for p in parts]
        if len(nums) == 1:
            value = nums[0]
        elif len(nums) == 2:
            value = nums[0] * 3600 + nums[1] * 60
        else:
            value = nums[0] * 3600 + nums[1] * 60 + nums[2]
        return (value, False) if value < 2 ** 31 else (None, True)
    return None, True


def test_service_time_parsing_matches_python(spark):
    from hypothesis import given, settings, strategies as st
    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(
        st.none(),
        st.from_regex(r"\A ?[0-9]{1,3}(:[0-9]{1,2}){0,3} ?\Z", fullmatch=True),
        st.text(alphabet=" 0123456789:-+.a", max_size=9)))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    rows = df.select("v", times.service_seconds("v").alias("s"), times.service_time_invalid("v").alias("bad")).collect()
    for r in rows:
        value, bad = python_service_seconds(r.v)
        assert r.s == value, r.v
        assert bool(r.bad) == bad, r.v
