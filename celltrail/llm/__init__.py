"""Operators that turn a raw text corpus into training data for language models. See ``README.md`` in this folder.

This package is pickled by value and shipped with each task, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
