"""Preparation of text corpora for language-model training.

Each module holds one operator on document, page or label tables; nothing
outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
