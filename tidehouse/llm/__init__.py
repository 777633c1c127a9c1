"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- Null text is treated as empty, and a *word* is a run of characters other than ASCII whitespace.
- IDs may be null or duplicated. Where the smallest ID takes precedence, nulls sort last.
- Other columns are ignored, but are overwritten if they share a name with an output column.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
