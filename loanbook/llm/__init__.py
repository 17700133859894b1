"""Preparing text corpora and embeddings for language-model training.

Each module holds one operation with its own general interface and, at the
end, the ready-made job that applies it to a folder of Parquet tables. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
