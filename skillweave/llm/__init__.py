"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
