"""Credit-bureau and loan analytics on Spark.

The package turns a lender's loan tables and the credit-bureau reports pulled
for its applications into labelled modelling datasets, bad-rate reports,
customer feature tables, weight-of-evidence screens, data-quality profiles and
model comparisons.  Every job is a lazy ``DataFrame`` plan: tables are read
from Parquet, transformed with built-in Spark SQL expressions, and only small
fitted parameters (bin edges, means, model coefficients) are ever collected.

Layout:

* ``sources``   - reading the input tables, CSV hand-off, stage checkpoints
* ``functions`` - column expressions: lenient number/date parsing, month gaps,
                  guarded ratios, formatting
* ``operators`` - generic DataFrame operators: aligned unions, deduplication,
                  pivots, binning, weight of evidence, profiling
* ``plans``     - the credit jobs built from those operators
* ``streaming`` - incremental versions of jobs over arriving rows
"""

from bureaucraft.config import DatasetConfig, DEFAULT_CONFIG

__all__ = ["DatasetConfig", "DEFAULT_CONFIG"]
