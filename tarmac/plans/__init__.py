"""Runnable jobs, one package per subject area.

A job is a function ``job(spark, data_dir, ...)`` that reads the input tables in ``data_dir`` and returns
its result. Jobs that write output take ``output_dir``; if it is omitted, they write to a scratch folder
that exists for the lifetime of the Spark application. If a job can be expressed in plain SQL, the
equivalent query is in the same package, in a file named after the job.
"""
