"""LLM training data preparation: filtering, deduplication, mixing, encoding and search.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as empty, and null IDs sort last.
* A document is identified by its ID and text. Rows that match on both are the same document and are never
  counted as duplicates of each other. Rows that share only the ID are ordered by a hash of their text.
* Other columns pass through regardless of name, unless overwritten by an output column of the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
