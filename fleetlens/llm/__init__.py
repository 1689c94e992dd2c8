"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and the ``run_*`` jobs that apply it to a folder
of tables.  Nothing else in the library imports this package.
"""
