"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take and return DataFrames. Those that add columns overwrite any input column with the
same name as an output column and preserve all others. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
