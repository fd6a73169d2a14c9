"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
its docstring says otherwise, edge cases are handled as follows:

- Null text is treated as empty. Texts are processed in full, and task memory scales only with the
  longest text.
- Other columns are ignored, regardless of their names and values. Functions that filter documents
  pass them through unchanged.
- Reports have one row per input row, so duplicate rows produce duplicate results and empty input
  produces an empty report.
- A null `doc_id` sorts last. Rows with the same `doc_id` are distinguished by their text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and regex but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
