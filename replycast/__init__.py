"""Lead scoring on Spark: prepare contacts, train and apply reply models, and monitor them."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
