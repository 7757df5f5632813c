"""Prepare a text corpus for training: filter, deduplicate, decontaminate, archive and tokenize it.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column. They read
no other columns, so extra columns may have any name. Null text is treated as empty and invalid UTF-8 bytes
as U+FFFD. Text is never truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
