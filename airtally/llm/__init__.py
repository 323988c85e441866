"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

The operators take a table of documents with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- a null ``doc_id`` is preserved, and sorts last where order matters;
- rows with the same id and text count as one document, and each gets that document's result;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
