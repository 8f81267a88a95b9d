"""Prepare text for training language models: filter, deduplicate, mix, pack, shard and search it.

Nothing else in the library imports this package. Its operators take documents as a DataFrame with
an integer ``doc_id`` and a ``text`` column; :mod:`ledgersift.llm.jobs` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
