"""Text corpus preparation for language-model training.

The operators filter, deduplicate, mix and tokenize documents. ``queries`` applies each of them to
a directory of tables, and this package's ``README.md`` describes them. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
