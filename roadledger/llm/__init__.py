"""Text corpus preparation for language model training: extraction, scoring, deduplication and mixing.

Operators take a DataFrame with `doc_id` and `text` and return its rows with additional columns. Unless
documented otherwise, they all follow these conventions:

- Null text is treated as empty, and text is never truncated.
- A document is a distinct (`doc_id`, `text`) pair. Duplicate rows count as one document and all get its result.
- Documents are ordered by `doc_id`, nulls last. Ties between different texts are broken by their hash.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
