"""Preparation of text for training language models: rules, de-duplication,
decontamination, scoring, formatting, encoding and sharding of documents.

Every operator takes and returns DataFrames and names its result columns; none
needs another part of the package at run time but the session helpers.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
