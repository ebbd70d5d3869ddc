"""Operators that turn a corpus into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import metaferry

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(metaferry)
