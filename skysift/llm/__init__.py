"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.

Document operators take a DataFrame with a ``text`` column; those that compare documents also need
an integer ``doc_id``. Texts are processed without truncation. Null text is treated as empty, and
invalid UTF-8 bytes as U+FFFD. Output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
