"""Prepare a text corpus for language model training: filter, deduplicate, mix, tokenize and shard it.

Every operator takes a DataFrame with a bigint ``doc_id`` and a string ``text``, and handles edge cases the same way:

- A null text is treated as an empty string.
- Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
- Extra columns never affect processing, regardless of their names. Operators that filter or order documents preserve
  the input columns exactly; all others return only their documented columns.
- An empty table yields an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
