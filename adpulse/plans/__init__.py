"""End-to-end jobs: each reads its tables from a folder and returns a DataFrame.

Every public job here takes ``(spark, data_dir)`` first; optional keyword
arguments name output locations for the jobs that also write.
"""
