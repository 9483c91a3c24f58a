"""Traffic roll-up on small rows built here."""

import contextlib
import io

from tramline.operators import traffic

VOLUMES = "end_time string, site int, sum_volume int, avg_volume int"
SITES = "site_id int, site_description_lower string, region string, lat double, lon double"
HOUR = "2024-03-18 07:00:00.000"


def rolled(spark):
    volumes = spark.createDataFrame([
        (HOUR, 1, 10, 2), (HOUR, 1, 5, 1), (HOUR, 1, None, 9), (None, 1, 7, 7), (HOUR, 0, 3, 4), (HOUR, 2, 8, 8),
        (HOUR, 3, 6, 6), (HOUR, None, 1, 1)], VOLUMES)
    sites = spark.createDataFrame([
        (1, "b", "north", 53.1, -6.1), (1, "a", "south", 53.2, -6.2), (1, "a", None, 53.3, -6.3), (1, "0", "x", 0.0, 0.0),
        (None, "null id", "west", 53.4, -6.4), (2, "origin", "east", 0.0, 0.0), (3, "nan", "east", float("nan"), -6.0)],
        SITES)
    return traffic.site_hours(volumes, sites)


def test_site_rows_multiply_sums_and_the_smallest_gives_the_position(spark):
    got = {(r.site, r.end_time): (r.sum_vol, r.avg_vol, r.site_desc, r.region, r.lat, r.lon, r.dow, r.hour)
           for r in rolled(spark).collect()}
    assert got == {(1, HOUR): (30, 6, "a", "south", 53.2, -6.2, 0, 7), (0, HOUR): (3, 4, "null id", "west", 53.4, -6.4, 0, 7)}


def test_detector_rows_are_summed_without_a_sort(spark):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        rolled(spark).explain("formatted")
    sorted_sums = [block for block in text.getvalue().split("\n\n") if "SortAggregate" in block and "sum_volume" in block]
    assert "HashAggregate" in text.getvalue() and not sorted_sums
