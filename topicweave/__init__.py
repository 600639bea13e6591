"""topicweave: topic classification and document analytics on Spark DataFrames.

The package segments and tokenizes Chinese news text, builds hashed TF-IDF
features, trains and evaluates online LDA topic models, names topics after the
labels that load on them, tags new texts with their strongest topics, queries
nested documents, counts words in tables and streams, and reads and writes
CSV, JSON, text, document collections and LIBSVM files.

Every public function takes and returns DataFrames (or a SparkSession plus
paths) and leaves planning to Catalyst.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the package's functions with the tasks that call them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
