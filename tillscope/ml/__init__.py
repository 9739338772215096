"""Models trained on customer values: clustering, nearest neighbours and forecasting."""

import sys

from pyspark import cloudpickle

# Pickle this package's numpy helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
