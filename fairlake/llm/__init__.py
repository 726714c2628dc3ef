"""Preparation of text corpora for language-model training: filtering, deduplication, mixing and packing.

Each module holds one operator, a function from DataFrames to a DataFrame. ``queries`` applies the operators with
production settings to a folder of tables. All rows stay on the executors; what reaches the driver is bounded by a
parameter that the operator documents. Intermediate tables go to the shared folder in ``spark.checkpoint.dir``.
"""
