"""All jobs and reports, exposed as functions that take a Spark session and the folder of input tables.

Jobs that persist state or publish files write to a new folder under ``spark.checkpoint.dir``, and model calls are
replayed from the call log, so queries never modify their inputs or incur API costs. For persistent outputs and a
live model, call the jobs in ``ownerline.plans`` and ``ownerline.streaming``.

Where a query can be expressed in SQL, a constant next to it holds the DuckDB equivalent, and the tests compare the two.
"""
