"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. Null text is treated as empty. Operators that add
columns preserve all rows and other columns, and overwrite input columns of the same name.
Intermediate tables are written to ``spark.checkpoint.dir``, and pseudo-random values are derived
from row hashes, so lost tasks are recomputed deterministically.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
