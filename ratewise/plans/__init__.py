"""Named jobs over a table root.

Every public job here takes ``(spark, root)``, where ``root`` is a folder with
one ``<table>.parquet`` dataset per table, and returns a DataFrame. Batch jobs
are lazy; streaming jobs run their stream to completion over the data present
and return the table they wrote. Where a job's result can be stated in plain
SQL, the module keeps that statement next to the job as ``<NAME>_SQL`` so the
job can be compared with it.
"""
