"""Operators that turn raw text into training data for language models.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Throughout the package,
null text is treated as empty, and a word is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
