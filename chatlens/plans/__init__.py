"""Jobs: functions of ``(spark, base_dir)`` that read a dataset folder and return a DataFrame.

``base_dir`` holds the input tables as ``<name>.parquet``. Jobs that write output put it under
the session's shared scratch folder (``spark.checkpoint.dir``).
"""
