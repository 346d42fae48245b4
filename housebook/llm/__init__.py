"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator says
otherwise, null text is treated as empty, duplicate rows each produce their own result, and output
columns overwrite input columns of the same name. All other columns pass through unchanged.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
