"""daylake: date-partitioned ingestion and lake reporting on Spark.

The library turns daily API exports (JSON and CSV files landed in a landing zone,
or collections read through a connector) into date-partitioned Parquet tables,
replacing only the load-date partitions a run touches so reruns are safe. Around
the loads it provides the jobs a data team runs next to them: request building
and fetching, landing checks and quarantine, backfills, table maintenance,
cluster-step reporting, streaming variants of the loads, and reports over the
raw event, invoice and member tables.

Every operator is a plain function over DataFrames; the caller owns the
SparkSession and every location is a URI.
"""

__version__ = "0.1.0"
