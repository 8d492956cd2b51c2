"""Text corpus preprocessing for LLM training: filtering, cleaning, scoring and encoding.

Unless documented otherwise, an operator reads only the columns it names, so extra columns may have
any name. It treats null text as empty, never truncates text, and returns one row per input row,
including duplicates and rows with a null id. Empty input produces empty output.
"""

from pyspark import cloudpickle

import shelfcast

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(shelfcast)
