"""Detect and classify duplicate questions with Spark.

The layers build on each other in this order:

* ``functions``: column expressions for texts, pairs and vectors.
* ``sources``: explicit schemas, readers, writers and the shared scratch directory.
* ``operators``: DataFrame transformations such as features, splits and metrics.
* ``models``: classifiers, hyperparameter search, neural network training and the pretrained encoder.
* ``streaming``: incremental jobs over incoming files.
* ``plans``: end-to-end jobs that take a Spark session and a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
