"""fuelcast: distributed next-day fuel-price forecasting on Spark.

The package turns raw, dirty price readings reported by filling stations into
curated readings, daily per-series features, a gradient-boosted next-day price
model and its forecasts.  Every stage is a lazy Spark DataFrame transformation;
only scalar statistics, fill values, category labels and fitted trees ever
reach the Spark driver.

Layout:

* ``functions``  column expressions (string cleanup, date parsing, geohash)
* ``sources``    raw schema, readers and sinks
* ``operators``  DataFrame -> DataFrame building blocks (curation, features,
                 training set, encoding, boosting, reports)
* ``plans``      end-to-end jobs and named reports over a folder of tables
* ``streaming``  Structured Streaming versions of the curation jobs
"""

__version__ = "0.1.0"
