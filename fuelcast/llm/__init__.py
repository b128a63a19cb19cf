"""Operators that turn a document corpus into language-model training data.

Their functions travel to the workers by value, so a cluster needs no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
