"""Spark analytics for anonymous three-choice check-in polls run by many schools.

Subpackages:

* ``functions``: labels, phases and shared column expressions.
* ``sources``: declared schemas, table reading, tenant filters, legacy sheets, loaders.
* ``operators``: report facts, session views, reports, quality reports, maintenance.
* ``plans``: whole-run jobs that write tables.
* ``streaming``: Structured Streaming queries and the change-log sink.

``tallyspark.jobs`` has one ready-to-run job per query, taking ``(spark, data_dir)``.
"""
