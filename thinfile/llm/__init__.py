"""Prepare text corpora for training language models: filter, deduplicate, score, tokenize and pack.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text` column, treat null text
as an empty string, and return an empty DataFrame for empty input. Each `doc_id` must identify a single text. Duplicate
rows are allowed, but operators that compare documents treat different texts with the same ID as one document.

Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
