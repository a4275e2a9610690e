"""featureflow: turn labelled image collections into compact feature tables with Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs
(``plans``) and streaming jobs (``streaming``). Nothing here starts a session on
import; every entry point takes the caller's ``SparkSession``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
