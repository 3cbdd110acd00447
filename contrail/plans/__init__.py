"""Analytic jobs, one module per subject.

Every job is a function from DataFrames to a lazy DataFrame; the ``*_job``
functions take ``(spark, base_dir)`` and read the stored tables themselves.
"""
