"""Publish several tables by name at once, each with its description.

Every publication writes its tables to a new folder and only then points the
named tables there.  Queries that are running keep the files they began with.
Earlier folders stay; remove them by age.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _finished(spark: SparkSession, root: str) -> list[str]:
    """The folders of all publications that were written to the end, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    found = path(root).getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path(f"{root}/*/_finished/_SUCCESS"))
    return sorted(posixpath.dirname(posixpath.dirname(f.getPath().toString())) for f in found or [])


def switch(spark: SparkSession, comments: Mapping[str, str], root: str, database: str) -> bool:
    """Point all named tables at the latest finished publication; returns whether there is one.

    Only the catalog changes, so this is quick; after a stop between two tables
    another call completes it.
    """
    folders = _finished(spark, root)
    if not folders:
        return False
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, comment in comments.items():
        table, location = f"`{database}`.`{name}`", f"{folders[-1]}/{name}"
        rows = spark.read.parquet(location)
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=location, source="parquet", schema=rows.schema, description=comment)
        elif spark.table(table).dtypes != rows.dtypes:
            raise ValueError(f"{table} has other columns than the new rows; drop the table and publish again")
        else:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.sql(f"COMMENT ON TABLE {table} IS '{comment}'")
            spark.catalog.refreshTable(table)
    return True


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], comments: Mapping[str, str], root: str, database: str) -> None:
    """Write all tables to a new folder under ``root``, then switch ``database`` over to them.

    A stop before all are written leaves the named tables as they are.
    """
    began = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{began}/{name}")
    spark.range(0).write.parquet(f"{root}/{began}/_finished")
    switch(spark, comments, root, database)
