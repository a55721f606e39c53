"""Operators that prepare text corpora for training language models.

The functions that run inside tasks are shipped with each job by value, so
the workers need this package neither installed nor on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
