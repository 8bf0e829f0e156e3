"""Preparation of text for training language models, as Spark jobs.

Each module is one operator: a general function over any table of texts, and
a job ``name(spark, source)`` that applies it with production parameters to
the ``documents`` (or ``pages``) table in the folder ``source``.

Conventions shared by all operators: a null text counts as an empty one unless
the docstring says otherwise; an empty table gives an empty result; repeated
rows are judged one by one; only the columns named by the caller are read, so
other columns may have any name.
"""
