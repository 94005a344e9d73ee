"""featurecraft: feature engineering, model training, blending and evaluation as Spark DataFrame jobs.

Stateless operators are functions from DataFrame to DataFrame (usable with ``df.transform``);
fitted operators keep their statistics in DataFrames that can be written as Parquet.
Domain jobs that bind the operators to concrete tables live in :mod:`featurecraft.plans`.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (pandas UDFs, state functions, archive
# readers) are shipped with the task, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
