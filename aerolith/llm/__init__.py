"""Preparing text for language models: tokenising, de-duplicating, cleaning,
extracting, archiving and packing documents, each as a Spark job.

Every module holds one operator with its own general interface and a thin
``(spark, root)`` query that applies it to a whole table. Operators read only
the columns they name, so further columns of an input can have any name.
Nothing else in the library imports this subpackage.
"""
