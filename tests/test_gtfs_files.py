"""Reading GTFS folders and zips into raw rows, and writing kept rows back out.

The feed files here are made up for the test.
"""

import io
import os
import random
import tempfile
import zipfile
from pathlib import Path
from tramline.sources.traffic_files import scan_sites, scan_volumes

STOPS = ("﻿stop_id, stop_name,stop_lat,stop_lon,level_id,location_type\n"
         "S1,\"Main, St\",+53.1,-6.1,L1,0\n"
         "\n"
         "S2,Oak,53.2,-6.2\n"
         "S3,Elm,53.3,-6.3,L3,1,surplus\n")
TRIPS = "route_id,service_id,trip_id,note\nr1,WK,t1,hello\nr1,WK,t2,\n"
TIMES = "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nt1,8:00:00,8:00:00,S1,1\nt1,25:10:00,25:10:00,S2,2\n"


def make_folder(root):
    os.makedirs(f"{root}/nested")
    with open(f"{root}/nested/stops.txt", "w", encoding="utf-8") as f:
        f.write(STOPS)
    with open(f"{root}/trips.txt", "w") as f:
        f.write(TRIPS)
    with open(f"{root}/stop_times.txt", "w") as f:
        f.write(TIMES)
    with open(f"{root}/notes.txt", "w") as f:
        f.write("junk,file\n1,2\n")


def test_traffic_csv(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{scratch}/v1.csv", "w") as f:
        f.write("end_time,region,site,detector,sum_volume,avg_volume,weighted_avg,weighted_var,weighted_std_dev\n"
                "2024-03-04 01:00:00.000,NTH,7,1,46,12,12.2,2.9,1.70\n2024-03-04 01:00:00.000,,7,2,NULL,,,,\n")
    with open(f"{scratch}/sites.csv", "w") as f:
        f.write("site_id,site_description_cap,site_description_lower,region,lat,lon\n"
                "NULL,X,x,NULL,0,0\n7,A,a,NTH,51.6,-9.9\n")
    v = scan_volumes(spark, f"{scratch}/v*.csv").collect()
    assert v[1].sum_volume is None and v[0].weighted_std_dev == 1.7
    s = {r.site_id: r for r in scan_sites(spark, f"{scratch}/sites.csv").collect()}
    assert s[0].region is None and s[7].lat == 51.6
