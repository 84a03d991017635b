"""Text corpus preparation for language models: filtering, deduplication, scoring and packing.

Operators take a DataFrame with `doc_id` and `text` and ignore other columns, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
