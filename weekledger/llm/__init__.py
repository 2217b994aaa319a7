"""Text and embedding preprocessing for language model training.

Document DataFrames have ``doc_id`` (an integer) and ``text``; vector DataFrames have ``vec_id`` and ``embedding``.

Row-wise operators (token counts, encoding, secrets, language, quality) return every input row, including duplicates
and null ids. They preserve other columns and overwrite any that share a name with an output column.

Cross-row operators (near duplicates, repeats, packing, neighbours) identify rows by id. They drop rows with a null id
and deduplicate by id, keeping the row whose text or vector sorts highest.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value along with the UDFs, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
