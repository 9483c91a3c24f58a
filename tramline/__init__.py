"""tramline: public-transport analytics on Apache Spark.

Timetable (GTFS) import, cleaning and pruning, route geometry, network-wide
timetable queries such as departure boards and next trips, GTFS-Realtime delay
history, road-traffic roll-ups and the arrival-delay models built from them.
Every operator is a function from DataFrames to DataFrames; the ``plans``
package wires them into named jobs that read a folder of raw tables.
"""

__all__ = ["session"]
