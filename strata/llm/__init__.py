"""Preparation of training text: mixing, token counts, extraction, search, filtering, deduplication, packing, manifests.

Each module holds one operator on DataFrames and a ``*_job(spark, tables_dir)``
that applies it to a stored table. ``corpus_pipeline.py`` at the top of the
repository chains several of them.
"""
