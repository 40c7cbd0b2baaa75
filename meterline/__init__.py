"""meterline: a Spark-native warehouse job for telecom usage deliveries.

It loads weekly usage files (typed records or raw CSV lines) into a partitioned
Parquet fact table, keeps loads replayable through a deterministic event
fingerprint, checks data quality, publishes usage views and enforces retention.
Every step is a DataFrame / Spark SQL plan; nothing passes rows through the
Python driver.
"""
