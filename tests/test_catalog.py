"""Creating the database and stored tables in the session catalog."""

from __future__ import annotations

from tillroll.sources.catalog import create_database, create_tables


def test_create_database_and_tables_once(spark, tmp_path):
    name = "tillroll_catalog_test"
    assert create_database(spark, name, str(tmp_path / "db")) is True
    assert create_database(spark, name, str(tmp_path / "db")) is False
    assert sorted(create_tables(spark, name)) == ["customer", "invoice", "invoice_details", "product"]
    assert create_tables(spark, name) == []
    schema = spark.table(f"{name}.product").schema
    assert [f.dataType.simpleString() for f in schema.fields] == ["string", "decimal(10,2)", "string"]
    spark.sql(f"DROP DATABASE {name} CASCADE")
