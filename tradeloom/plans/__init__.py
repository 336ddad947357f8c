"""Ingestion and batch jobs, grouped by domain.

A job is a function ``(spark, inputs, ...) -> DataFrame``. Jobs that publish also take an
``output`` directory, and jobs whose validation can block publishing take ``strict``. Each job's
transformations live in the same module and take and return DataFrames.
"""
