"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

- Null text is treated as empty, and text is never truncated. Offsets are zero-based code point
  positions, and end offsets are exclusive.
- An operator that adds columns overwrites any with the same names and preserves the rest.
- Empty input produces an empty result with the usual schema.
- Results do not depend on how the input is partitioned.

The NumPy kernels are pickled by value with their tasks, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
