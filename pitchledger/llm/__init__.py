"""Text corpus preparation for model training: filtering, deduplication, scanning and tokenization.

Every operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns. Unless documented
otherwise:

* Null text is treated as empty, and text is never truncated.
* Reports return one row per input row, including duplicate rows and null or duplicate ids.
* When selecting the smallest id, nulls sort last and ties are broken by a hash of the text.
* Extra columns, regardless of name, are ignored by reports and passed through by filters.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
