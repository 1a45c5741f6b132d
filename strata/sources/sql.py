"""Read a table or a query result from a SQL database.

Two kinds of database are supported:

* a JDBC database (``url`` given): the query runs in the database and the result
  is read in parallel when a numeric partition column and its bounds are given;
* the Spark SQL catalog (no ``url``): the query runs in Spark against catalog
  tables and views, which is how a cluster usually exposes its warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_source(spark: SparkSession, query: str, url: str | None = None, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` (a table name or a SELECT statement) and return its rows."""
    if url is None:
        text = query.strip()
        return spark.sql(text) if " " in text else spark.table(text)
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    text = query.strip()
    if " " not in text:
        reader = reader.option("dbtable", text)
    elif partition_column:
        # A partitioned read needs dbtable; wrap the statement as an aliased subquery.
        reader = reader.option("dbtable", f"({text}) src")
    else:
        reader = reader.option("query", text)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
