"""Reading the traffic detector export and the site list from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOLUME_SCHEMA = ("end_time string, region string, site int, detector int, sum_volume int, avg_volume int, "
                 "weighted_avg double, weighted_var double, weighted_std_dev double")
SITE_SCHEMA = ("site_id int, site_description_cap string, site_description_lower string, region string, "
               "lat double, lon double")


def scan_volumes(spark: SparkSession, glob: str) -> DataFrame:
    """All volume files matching ``glob`` (one header line each), with an explicit schema."""
    return (spark.read.option("header", True).option("nullValue", "NULL").option("emptyValue", "")
            .schema(VOLUME_SCHEMA).csv(glob))


def scan_sites(spark: SparkSession, path: str) -> DataFrame:
    """The site list; 'NULL' text is null and a missing site id becomes 0."""
    sites = spark.read.option("header", True).option("nullValue", "NULL").schema(SITE_SCHEMA).csv(path)
    return sites.withColumn("site_id", F.coalesce(F.col("site_id"), F.lit(0)))
