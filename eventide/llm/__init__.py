"""Operators for preparing language-model training data.

Each module holds one operator: its general functions, then the job that
applies it to a folder of tables (``documents``, ``pages``, ``labels``,
``benchmark``). Jobs take (spark, data_dir) and return a DataFrame.

Texts are read whole. Where a task needs arrays instead of rows, it works on
Arrow batches cut into pieces of about a megabyte, so its memory depends on
the longest text, not on the size of a partition.
"""
