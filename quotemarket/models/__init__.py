"""Models that predict competitor prices, offer availability and price model errors."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
