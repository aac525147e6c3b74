"""Batch jobs: each reads a study, composes operators and returns its result.

A job is called as ``job(spark, source)``, where ``source`` is a directory of Parquet tables or a
:class:`~raresift.sources.study.StudyFiles`. Jobs that write files also take ``out_dir``.
The ``*_sql`` modules provide reference implementations in DuckDB SQL for independent validation.
"""
