"""requestscope: web-request attack detection and analytics on Apache Spark.

The package turns raw web traffic records (request exports, the prediction
log of a detection service, reverse-proxy access logs and firewall audit
records) into cleaned tables, security features, trained detectors, scored
verdicts and dashboard reports.  Every operator is a function from Spark
DataFrames to a DataFrame, so the same code runs on a laptop and on a
cluster; the ``jobs`` modules wire the operators to tables on storage.
"""

__version__ = "0.1.0"
