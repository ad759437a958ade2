"""End-to-end jobs over a folder of input tables.

- ``jobs``       one ``(spark, data_dir) -> DataFrame`` function per query
- ``build``      build, verify and atomically publish the mart; reuse a published one
- ``refresh``    merge newly landed release rows into the published mart, once per file
- ``ingest``     batch load of landed release lines into quotes, quarantine and audit tables
- ``dashboard``  the one-series history-and-forecast view
- ``workspace``  where jobs keep their tables (under ``spark.checkpoint.dir``)
"""
