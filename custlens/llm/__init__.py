"""Preparation of text, page and vector corpora for model training.

Code that runs on the executors travels with the tasks, so workers need only PySpark and the third-party
packages named in the README.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
