"""Catalog helpers for teams that keep the stored tables in a metastore.

They create the database and the four stored tables as Parquet tables if missing. Parquet
tables in a catalog do not enforce keys or NOT NULL, so loads into them should be checked with
``operators.checks.validate_batch`` first; multi-table all-or-nothing publishing needs the
versioned layout in ``sources.versioned`` instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.schema import STORED_TABLES


def create_database(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create the database if it does not exist, optionally at ``location``; True when this
    call created it."""
    existed = spark.catalog.databaseExists(name)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return not existed


def create_tables(spark: SparkSession, database: str) -> list[str]:
    """Create customer, invoice, product and invoice_details in ``database`` if missing, with
    their stored column types; returns the names this call created."""
    created = []
    for spec in STORED_TABLES:
        full = f"`{database}`.`{spec.name}`"
        if spark.catalog.tableExists(spec.name, database):
            continue
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet")
        created.append(spec.name)
    return created
