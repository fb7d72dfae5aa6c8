"""Spark jobs for geotagged incident reports, posts and the polygon layers they fall in."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with each task,
# and the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
