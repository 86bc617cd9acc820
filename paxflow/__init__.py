"""Route-level international air passenger analytics on Apache Spark.

The package turns a raw monthly extract of passenger counts on US international
routes into typed, corrected facts, joins airport geography, country indicators
and jet fuel prices onto them, and computes trends, rankings, market shares,
seasonality, pandemic recovery, baseline forecasts and demand models, all as
DataFrame plans that Spark distributes.

Sub-packages:

* ``functions``  column expressions (number parsing, calendar, codes, distance)
* ``sources``    readers and writers for the landed tables
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs and the named queries built from the operators
* ``streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
