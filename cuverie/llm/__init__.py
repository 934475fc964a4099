"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- it returns one output row per input row, so duplicates are preserved and empty input gives empty output;
- ids may be null or duplicated;
- texts are never truncated, and a null text is treated as empty;
- a word is a run of characters other than ASCII whitespace;
- extra columns pass through, unless a result column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
