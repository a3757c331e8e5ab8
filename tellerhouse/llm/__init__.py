"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``.
They select those columns first, so extra columns are ignored regardless of their names. Empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
