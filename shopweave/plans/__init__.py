"""Batch jobs.

Every job is a function of ``(spark, source, ...)`` that returns a DataFrame. ``source`` is anything
that :func:`shopweave.sources.tables.open_tables` accepts. Jobs that write also take ``target``, the
root of a :class:`shopweave.sources.store.Store`; if omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
