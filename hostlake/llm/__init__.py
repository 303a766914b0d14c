"""Training-data operators for large text corpora: language, quality, near duplicates, mixing, packing.

Functions of this package are sent to executors by value, so only the driver needs it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
