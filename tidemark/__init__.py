"""tidemark: batch and streaming analytics jobs for an online shop, built on PySpark.

Every job is a plain function from DataFrames (or table folders) to a DataFrame,
declared with the DataFrame API so Catalyst can push filters into the Parquet scans,
prune columns, pick join strategies and re-plan adaptively at run time.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions by value with every Python UDF, so executors run the
# jobs without a separate install of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
