"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with each job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
