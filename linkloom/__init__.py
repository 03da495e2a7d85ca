"""Build nested documents from delimited node and link files, and keep their index up to date."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need the third-party packages but not linkloom itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
