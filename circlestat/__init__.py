"""circlestat: friendship-graph and business-review analytics on Apache Spark.

The package is organised by layer:

* ``functions`` -- column expressions (text cleaning, rating parsing, locality match).
* ``sources``   -- readers and writers: parquet tables, delimited text lines, staged text.
* ``operators`` -- DataFrame-to-DataFrame building blocks (friend sets, reciprocal pairs,
  mutual-friend counting, rating averages, top-k, detail joins).
* ``plans``     -- end-to-end queries over a data folder and the command-line jobs.
* ``streaming`` -- Structured Streaming versions of the ingest and rating queries.
"""

__version__ = "0.1.0"
