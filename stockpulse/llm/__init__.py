"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and, beside it, the
query that applies it to a folder of tables.  Nothing outside this package
imports it.

Functions that run inside tasks travel to the executors with the task, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
