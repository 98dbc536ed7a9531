"""Text corpus preparation for language-model training: deduplication, filtering, scoring, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``; a few also read ``source`` or
``lang``. Other columns may have any name. When an operator passes input columns through, its output columns
overwrite any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
