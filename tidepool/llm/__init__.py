"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame. Beside each operator
stands a job, ``job(spark, folder) -> DataFrame``, that applies it to a whole table.
"""
