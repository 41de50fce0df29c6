"""Operators that prepare text corpora for language-model training. Nothing else in the library imports them.

Shared conventions:

- Column names are parameters. Extra columns never affect an operator; when it returns the input
  columns, a result column replaces an input column of the same name.
- Ids are integers. Null text is treated as an empty string, and empty input produces an empty result.
- A word is a maximal run of non-whitespace characters, where whitespace is the space and U+0009 to U+000D.
- Words, shingles and chunks are identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
