"""Prepare text corpora for language model training: filter, deduplicate, redact, mix, tokenize and store.

Functions named ``with_...`` preserve all input rows and columns and add their output columns. An input
column with the same name as an output column is overwritten; all others are unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
