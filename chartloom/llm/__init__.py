"""Text corpus preparation for language model training.

Each operator is a module of DataFrame transformations:

- ``warc``, ``url_filter``: archiving crawled pages and filtering their URLs.
- ``quality``, ``licenses``, ``fingerprints``: computing per-document signals.
- ``near_dedup``, ``substring_dedup``: deduplicating documents and passages.
- ``mixing``, ``packing``, ``sharding``: mixing, packing and sharding the filtered training data.
- ``collocations``: extracting collocations per language.
- ``conversation_repair``, ``chat_windows``, ``chat_examples``: converting raw turns to training
  examples.

``jobs`` applies them to the tables in a data directory. Operators take column names as parameters.
Those that add columns pass all others through, overwriting any that share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
