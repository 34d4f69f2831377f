"""Named plans: each runs one job or report end to end on a data directory and returns its result.

A plan is a function of ``(spark, data_dir)`` that treats the data directory as read-only. Plans that run a job
give it staged copies of the input and a new output directory under ``spark.checkpoint.dir``, and return its output.

Where a plan can be expressed in SQL, ``sql/<plan>.sql`` holds a DuckDB reference query that the tests compare it to.
"""
