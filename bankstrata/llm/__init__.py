"""Operators that turn raw text into training data for language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Other columns never
affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
