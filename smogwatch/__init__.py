"""smogwatch: air-quality sensor analytics on Spark DataFrames.

The package turns landed sensor payloads and topic messages into routed
readings, block and daily statistics with an air quality index, data-quality
gates, lag features for forecasting, per-station forecasting models and
reconciled predictions. Every job is a DataFrame transformation that Spark
partitions and shuffles; streaming variants reuse the same column expressions.

Sub-packages:

* ``functions`` -- column builders (JSON decoding, AQI, rounding, time).
* ``sources``   -- table, topic-folder and payload readers and sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- composed jobs (ingest, training, serving) with their writes.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (grouped-map fits, scoring, streaming state)
# are shipped by value, so workers need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
