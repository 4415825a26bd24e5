"""Text preprocessing for LLM training: scoring, filtering, deduplication and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless its docstring says otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with null ids;
- empty input produces an empty result with the usual schema;
- other columns are ignored regardless of name, or passed through by operators that return
  documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
