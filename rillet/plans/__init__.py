"""Jobs and queries built from the operators, sources and sinks.

Modules: ``words`` (token counts and running totals), ``users`` (id,name,age
lines and the user table), ``topics`` (queries over recorded topic
messages), ``courses`` (order generation, landing and counting), ``cdc``
(change capture), ``outputs`` (file sinks and time buckets), ``publish``
(topic messages) and ``database`` (JDBC work).  Query functions take
``(spark, data_dir)`` and read ``<data_dir>/<table>.parquet``.
"""


def table(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
