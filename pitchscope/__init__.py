"""pitchscope: football transfer-market analytics as Spark DataFrame jobs.

The package cleans and profiles raw scraped football tables, counts
co-occurring pairs (agents and clubs, dual citizenships, teammate birth
countries), builds career and trailing-season feature tables, groups players
into named tiers with k-means, predicts next-season transfers with exact
k-nearest-neighbour classification, and keeps current-state tables up to date
from streams of scraped rows.

Layout:

* ``sources``   - table readers and writers (Parquet, header CSV, vector TSV)
* ``functions`` - column expressions (text repair, seasons, hashing, vectors)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - the jobs: each takes ``(spark, root)`` and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the upsert and count jobs
"""

from pyspark import cloudpickle as _cloudpickle

import pitchscope as _self

# Functions shipped to Python workers (Pandas UDF kernels) are pickled by
# value, so executors need no separate installation of this package.
_cloudpickle.register_pickle_by_value(_self)

__all__ = ["session"]
