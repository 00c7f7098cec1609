"""rillet: streaming ingest and change-capture jobs on Spark DataFrames.

Every transform takes and returns a DataFrame, so the same code serves a
batch table and a Structured Streaming source.  Sources build DataFrames
from files, topics, JDBC tables and generators; sinks write them to files,
topics and JDBC tables; ``plans`` composes them into restartable jobs.
"""

__version__ = "0.1.0"
