"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
one function of (spark, folder) that applies it to the ``documents`` table in
that folder. ``corpus_pipeline.py`` at the top of the repository chains some
of them into one run.
"""
