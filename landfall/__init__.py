"""landfall: batch and streaming ingestion of order and sales records on Spark.

Reads CSV and JSON-lines landing files, watched folders and message streams;
decodes, splits, parses and validates records; conforms them to a fixed or
run-time schema; loads them into catalog tables with failures sent to a
dead-letter table; and archives input files once their rows have committed.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Spark tasks (UDF bodies, partition
# writers) travel with the task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
