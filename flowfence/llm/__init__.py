"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, they all handle edge cases as follows:

* There is one output row for each input row, so an empty table gives an empty result.
* A null text has no words. A null id or a null in any other column is passed through.
* Rows with the same id and text get the same result. Rows that share only the id are different
  documents.
* Extra columns are preserved, except that a result column overwrites one with the same name.
* Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
