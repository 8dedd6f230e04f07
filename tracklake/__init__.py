"""tracklake: playlist analytics on Spark.

Raw playlist API responses are normalised into song, album and artist
batches, staged as CSV, loaded into append-only warehouse tables, analysed by
ten dashboard views and used to train a popularity forest.  Every step is a
Spark DataFrame job; see the README for the module map.
"""

__version__ = "0.1.0"
