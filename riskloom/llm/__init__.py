"""Prepare text corpora for language model training: deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read only
the columns they name, so extra columns may have any name. Unless an operator documents otherwise:

- rows with a null id are dropped;
- rows are deduplicated by id, keeping the one whose text sorts last (see ``corpus.deduplicate_by_id``);
- null text is treated as empty, and text is never truncated;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
