"""Prepare a text corpus for language-model training: filter, deduplicate, mix, tokenize, store.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, and treat null text as empty.
``jobs`` applies each operator to the tables in a data directory. Nothing else in Sillon depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
