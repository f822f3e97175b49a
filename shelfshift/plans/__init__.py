"""Batch jobs and reports that wire together sources, operators and sinks.

Every job is a function ``job(spark, data_dir, ...)`` that returns its result as a DataFrame. Jobs
that also write results take ``out_dir``, which defaults to a scratch directory that exists for the
lifetime of the Spark application. ``sql/`` contains equivalent plain SQL queries used by the tests.
"""
