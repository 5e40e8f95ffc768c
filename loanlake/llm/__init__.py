"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and input text is never truncated.
- A null ``doc_id`` sorts after all other IDs.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and all receive the same result.
- Other columns are passed through. An output column overwrites any input column with the same name.
- Empty input produces empty output.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
