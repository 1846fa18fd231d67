"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
