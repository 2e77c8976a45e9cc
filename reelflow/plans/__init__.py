"""The reports and jobs. Each module pairs DataFrame functions with ``*_job(spark, root)`` readers."""
