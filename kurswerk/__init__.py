"""kurswerk: market data and financial news analytics on Spark.

Modules:

* ``sources``   – table schemas, file scans and sinks (CSV, JSON, HTML folders)
* ``functions`` – native column expressions (text cleaning, identifiers)
* ``operators`` – DataFrame operators (time series, as-of join, page parsing, models)
* ``plans``     – end-to-end jobs of ``(spark, data_dir)``, one per query
* ``streaming`` – Structured Streaming jobs (trade feed, article ingestion)
"""
