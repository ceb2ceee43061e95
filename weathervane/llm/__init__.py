"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``,
``text``): quality rules, token counts, near-duplicate groups, license
notices, fingerprints, byte-pair encoding, toxicity, packing, sharding and
language identification.  :mod:`weathervane.llm.queries` applies each of them
to a folder of tables.

Functions of this package that run inside tasks are pickled by value, so
workers need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
