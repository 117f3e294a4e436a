"""The analysis jobs, one module per dataset; each job has a DataFrame-level function and a
``(spark, data_dir)`` function named after the job."""
