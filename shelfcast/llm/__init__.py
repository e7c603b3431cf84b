"""Corpus preprocessing for language model training: filtering, deduplication, scoring and tokenisation.

Operators take a DataFrame with `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated.
- Rows with the same id and text are duplicates of one document, and each receives that document's result.
  Rows with the same id but different text are distinct documents. Null ids sort last.
- Other columns are ignored, regardless of name. Operators that filter or edit documents pass them through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
