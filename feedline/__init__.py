"""feedline: ingestion and analytics of a transit line-status feed on Apache Spark.

Subpackages:

- ``functions``: column expressions (quote stripping, strict time parsing, JSON).
- ``operators``: composable ``DataFrame -> DataFrame`` transforms.
- ``sources``: readers and writers for files, catalog tables, databases and message sinks.
- ``plans``: the named queries and load jobs, each a function of a session and a tables folder.
- ``streaming``: Structured Streaming jobs over landed tables and feeds.
"""

__version__ = "0.1.0"
