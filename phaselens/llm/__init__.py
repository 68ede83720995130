"""Operators for preparing LLM training corpora. The rest of the library does not depend on this package.

The input is any DataFrame with an integer `doc_id` column and a `text` column. The following rules apply to all
operators; see each operator's docstring for its specific behaviour:

- Each row is a document. Null text is treated as empty, and null ids are passed through unchanged.
- Rows with the same id and text are *duplicate rows*. Rows that share only the id are different documents.
- Texts are never truncated, regardless of length.
- Other columns are ignored regardless of name, and the `drop_...` functions return them unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate results are staged as Parquet under `spark.checkpoint.dir`, so executor loss recomputes at most one step.
"""

from pyspark import cloudpickle

import phaselens

# Serialize the code with each task so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(phaselens)
