"""Operators that prepare a text corpus for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an
operator documents otherwise:

- null text is treated as empty, and texts are never truncated;
- words are delimited by ASCII whitespace;
- empty input produces an empty result with the usual schema;
- other columns pass through, unless overwritten by an output column of the same name.

Operators scan their input more than once, so pass materialized tables. Intermediate results are
written to the shared workspace and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
