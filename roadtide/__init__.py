"""Spark pipelines that model road trips to outdoor facilities from bookings and a street map."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
