"""postwash: Spark-native ingestion and cleaning of social-post feeds.

The package is a library of DataFrame -> DataFrame transforms (``operators``),
column expressions (``functions``), readers and writers for topic logs and
landed feeds (``sources``), Structured Streaming helpers (``streaming``) and
ready-to-run jobs over a folder of tables (``plans``).  Every transform works
on batch DataFrames and, unless documented otherwise, on streaming ones too.
"""

__version__ = "0.1.0"
