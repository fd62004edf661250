"""Prepare a text corpus for language-model training: filtering, deduplication and packing.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any additional columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
