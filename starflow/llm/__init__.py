"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables. Nothing else in the package imports this subpackage.

Functions that run in tasks are sent with them, so executors need the libraries
that they use, but not this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
