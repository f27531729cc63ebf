"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. Documents have the columns ``doc_id`` and ``text``;
an operator selects only the columns it needs, so extra columns cannot collide with its output.
Spark handles partitioning and shuffles, and each task processes its texts in slices with numpy.
"""
