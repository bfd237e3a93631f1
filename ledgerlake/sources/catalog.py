"""Layers of named tables and views in the session's catalogue.

A layer is a database whose tables all lie in folders that are named when the
table is declared. Dropping a table forgets its name only; files are never
deleted. A reset layer can therefore be filled again while readers still hold
tables of its last filling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from .files import CSV_LAYOUT


def create_layer(spark: SparkSession, layer: str) -> str:
    """A layer of this name; one that exists stays as it is."""
    folder = new_output_dir(spark, f"layers/{layer}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{folder}'")
    return layer


def reset_layer(spark: SparkSession, layer: str) -> str:
    """The layer without any tables and views. Files that it named stay."""
    create_layer(spark, layer)
    for found in spark.catalog.listTables(layer):
        if not found.isTemporary:
            spark.sql(f"DROP {'VIEW' if found.tableType == 'VIEW' else 'TABLE'} `{layer}`.`{found.name}`")
    return layer


def declare_table(spark: SparkSession, name: str, columns: str, folder: str | None = None) -> str:
    """An empty table ``layer.table`` with typed ``columns``, kept as Parquet in a new folder."""
    folder = folder or new_output_dir(spark, name.replace(".", "/"))
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")
    return name


def declare_csv_table(spark: SparkSession, name: str, folder: str, columns: Sequence[str], sep: str = ",", multi_line: bool = False) -> str:
    """A table over the CSV files in ``folder`` and below, read in place: every column is text, the first line of a file is its header.

    ``multi_line`` lets quoted values hold line breaks; a file is then read by one task.
    """
    options = {**CSV_LAYOUT, "sep": sep, "multiLine": multi_line, "recursiveFileLookup": True, "path": folder}
    written = ", ".join(f"'{k}' '{str(v).replace(chr(39), chr(92) + chr(39))}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{c}` STRING' for c in columns)}) USING csv OPTIONS ({written})")
    return name


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by name, with the files that its folders hold now."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_rows(rows: DataFrame, name: str) -> None:
    """Append ``rows`` to a table by column name.

    Columns that ``rows`` lacks are NULL. A value that its column can't hold
    fails the job, as does a column that the table lacks.
    """
    rows.sparkSession.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=rows)


def store_view(spark: SparkSession, name: str, query: str) -> str:
    """Keep a query under a name; each read of it sees the tables as they are then."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name
