"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames; :mod:`.queries`
applies them to a folder of tables. Spark partitions and shuffles the rows; inside a task,
numpy works on whole Arrow batches.
"""
