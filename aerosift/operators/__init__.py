"""Generic DataFrame operators with no airline-specific logic.

Any key may be heavily skewed. Operators therefore use aggregations, which Spark partially
computes before the shuffle, and join the result back with ``joins.lookup``. None of them
processes an entire group in a window or a single task.
"""
