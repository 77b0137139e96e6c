"""Training-data operators over document tables.

Each module is one operator: a general interface on DataFrames, and one or
more jobs of ``(spark, tables_dir)`` that apply it to whole tables. Nothing
outside this package (and ``corpus_pipeline``) imports it.
"""
