"""roomgrid: keyed, distributed time-series preparation for building telemetry on Spark.

Raw per-minute sensor readings (climate, radiators, ventilation, people
counters, window contacts and a roof weather station) become gap-free
10-minute feature tables per room. Every operator is a DataFrame -> DataFrame
transformation with the entity key columns and the time column as
parameters, so any number of rooms is processed in one distributed plan.

Packages
--------
sources     typed scans of the landed tables, forecast blocks and the Parquet sink
functions   column expressions: time buckets, epoch/zone conversions, string similarity
operators   entity resolution, fusion, resampling, coverage windows, imputation,
            alignment, period splits, audits, derived features and forecast conversion
plans       the pipelines composed from the operators, one function per job
streaming   incremental versions of the bucket aggregations with exactly-once output
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to executors (the similarity UDF and the imputation
# solver) are serialised by value, so workers need no installed copy of this
# package; on a cluster it may still be shipped with --py-files as usual.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
