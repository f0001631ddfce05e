"""Operators that prepare a text corpus for LLM training. The rest of Kerbline does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
