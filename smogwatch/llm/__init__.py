"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame``; ``jobs`` applies
them to a folder of tables. Two helpers are shared:

* ``words``  finds and hashes the words of a batch of texts with array operations;
* ``blocks`` sends packed records through Spark's shuffle, one binary value per
  (batch, bucket) and not one row per record.
"""
