"""Text corpus preparation for language model training.

* Extract and filter: ``page_text``, ``quality``.
* Deduplicate: ``substrings``, ``lines``, ``simhash``, ``fingerprints``.
* Build the training set: ``mixing``, ``chat``, ``token_counts``, ``packing``.

``jobs`` applies these operators to the tables in a data directory. Documents are rows with an
integer ``doc_id`` and a ``text``; a word is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
