"""ticketlens: parking-citation analytics on Apache Spark.

Operators take and return DataFrames; jobs in ``ticketlens.plans`` and
``ticketlens.streaming`` compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
