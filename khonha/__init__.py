"""khonha: product retrieval for Thai and English catalogs on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  Column expressions: text cleaning, product prompts, the
  hashing encoder and vector arithmetic.  All run inside the JVM.
* ``sources``    Declared input schemas, table scans, binary-file folders,
  table and file sinks.
* ``operators``  Catalog, search-log, keyword, search, evaluation, run
  report, vector-store and training operators.
* ``plans``      The end-to-end jobs built from the operators.
* ``streaming``  Structured Streaming workers for queue messages and
  embedding requests.

Python code that runs inside Spark tasks (the top-k kernel, batch packing,
gradient steps, user encoders) is shipped by value, so executors need no
installed copy of the package.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
