"""Spark-native analytics for hourly weather-station readings.

Readings arrive as archive CSV files and as a JSON message feed. The library loads
them into a deduplicated hourly table, keeps running precipitation totals with
Structured Streaming, and computes daily, monthly and annual temperature and
precipitation statistics, wettest days, current conditions, station lookups and
data-quality reports for all stations at once. A question about one station is a
filter on the all-stations result.

Layout:

* ``functions``  column expressions (calendar checks, precipitation tenths, geometry)
* ``sources``    archive, feed and station loaders, table creation and upserts, sinks
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  Structured Streaming jobs over the feed
* ``plans``      whole jobs that read a folder of tables and return a result
"""

from stratus.session import build_session, checkpoint_root, scratch_path

__all__ = ["build_session", "checkpoint_root", "scratch_path"]
