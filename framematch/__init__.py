"""Reverse image search for video archives on Apache Spark.

Videos are indexed by the perceptual hash and colour histogram of every fifth frame. An image query
returns the most similar videos and the position of the match in each.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
