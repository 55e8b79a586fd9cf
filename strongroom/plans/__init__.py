"""Job entry points. Each job reads its input from a data directory and returns its result.

Every job is called as ``job(spark, data_dir)``. Jobs that write tables also take ``out_dir``.
Rerunning with the same directory resumes from its existing state; if omitted, a new directory is
created under ``spark.checkpoint.dir``. Dates that a job depends on are keyword arguments.
"""
