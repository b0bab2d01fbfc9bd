"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables)``, where ``tables`` is the folder holding
``feed_messages.parquet``, ``post_feed.parquet`` and the other tables, and
returns a DataFrame.  Streaming jobs run their query to completion on the data
present (``availableNow``), writing to a fresh folder under the session's
shared checkpoint folder, and return what they wrote, read back.
"""
