"""End-to-end queries over a data folder, the command-line jobs and their SQL twins.

Every query function takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  ``data_dir`` holds one ``<table>.parquet`` per table.
"""
