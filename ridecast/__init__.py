"""ridecast: hourly station demand panels, baselines, forecasts and scoring on Spark.

The library turns a raw ride export into zero-filled station-by-hour panels,
fits a hierarchical historical-mean baseline and a boosted-tree model, and
validates, scores and ranks competing forecasts by city and overall. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst and adaptive execution plan the physical work.
"""

__all__ = ["columns"]
