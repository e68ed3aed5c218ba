"""End-to-end jobs over a folder of raw tables, one function per job.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that write snapshots or
tables put them in a fresh folder under the session's checkpoint root.
"""
