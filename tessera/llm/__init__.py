"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a thin job
``job(spark, data_dir) -> DataFrame`` that applies it to a whole table."""
