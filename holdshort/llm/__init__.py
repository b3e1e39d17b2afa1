"""Text preparation for language-model training: extraction, filtering, dedup, mixing and packing.

Operators read only the columns listed in their docstrings and ignore all others, regardless of
name. Empty input produces an empty result. Multi-step operators run eagerly and checkpoint
intermediate results under ``spark.checkpoint.dir``, so they tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
