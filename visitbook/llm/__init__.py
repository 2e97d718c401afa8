"""Text corpus preprocessing for language model training.

Operators take DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Operators that filter or rewrite
documents preserve all input columns, regardless of their names. Other operators ignore columns they do not need.
``queries`` applies the operators to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
