"""Jobs that turn a text corpus into language-model training data.

Every operator takes DataFrames and column names and reads only the columns
it needs.  Functions that run on executors are shipped by value, so workers
need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
