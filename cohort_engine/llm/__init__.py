"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents (or conversations)
and :mod:`cohort_engine.llm.queries` applies them to whole tables.

Functions of this package that run inside tasks travel with their code, so the
package needs no installation on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
