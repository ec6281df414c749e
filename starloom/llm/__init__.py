"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Unless documented otherwise, an operator returns one row per input row, with its result columns appended to the
input columns. A result column replaces an input column of the same name; no other name collisions are possible.
Duplicate rows get identical results, texts are always processed in full, and empty input produces an empty result
with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
