"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Spark partitions, shuffles and joins them; within a task,
numpy and Arrow process batches of a few megabytes, or a single document if it is larger. Text is never truncated.
"""
