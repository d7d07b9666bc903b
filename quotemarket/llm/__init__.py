"""Operators that prepare text corpora, chats and embeddings for training language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Other columns pass through, except
that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
