"""External Parquet tables in Spark's catalog, partitioned by `commit` and `_year`.

A session caches file listings for folders it has read, but fetches a table's partitions from the catalog on each query.
As long as new rows arrive in new partitions, any session with the same catalog sees them without a `REFRESH TABLE`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from barloom.sources.files import Folder

# Subfolder with an empty marker file for each of a table's registered names, so that any writer can look them up.
_NAMES = "_names"

Partition = tuple[int, int]


def location_clause(folder: Folder) -> str:
    return (
        "LOCATION '"
        + folder.qualified().replace("\\", "\\\\").replace("'", r"\'")
        + "'"
    )


def create_database(folder: Folder, name: str) -> None:
    folder.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} {location_clause(folder)}")


def create_table(folder: Folder, name: str, columns: str) -> None:
    """Create the table if it does not exist. Raise ValueError if the name belongs to a different table."""
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, commit BIGINT, _year INT) "
        f"USING parquet PARTITIONED BY (commit, _year) {location_clause(folder)}"
    )
    if not _is_external_table_at(folder, name):
        raise ValueError(f"{name} is the name of another table than {folder.location}")
    folder.write_text(f"{_NAMES}/{name}", "")


def list_tables_at(folder: Folder) -> list[str]:
    """Return the table names registered for the folder in this session's catalog."""
    names = (path.removeprefix(f"{_NAMES}/") for path in folder.matches(f"{_NAMES}/*"))
    return [
        name
        for name in names
        if folder.spark.catalog.tableExists(name)
        and _is_external_table_at(folder, name)
    ]


def set_partitions(
    spark: SparkSession, name: str, locations: Mapping[Partition, str]
) -> None:
    """Replace the table's partitions. Stale ones are dropped last so readers never miss rows; their files are kept."""

    def format_spec(partition: Partition) -> str:
        return "PARTITION (commit = {}, _year = {})".format(*partition)

    def format_location(partition: Partition) -> str:
        return location_clause(Folder(spark, locations[partition]))

    partition_specs = (
        row.partition.split("/")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    )
    existing = {
        tuple(int(column.split("=")[1]) for column in columns)
        for columns in partition_specs
    }
    if to_add := locations.keys() - existing:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS "
            + " ".join(
                f"{format_spec(partition)} {format_location(partition)}"
                for partition in to_add
            )
        )
    for base_partition in (
        partition for partition in existing & locations.keys() if partition[0] == 0
    ):
        spark.sql(
            f"ALTER TABLE {name} {format_spec(base_partition)} SET {format_location(base_partition)}"
        )
    if to_drop := existing - locations.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS "
            + ", ".join(map(format_spec, sorted(to_drop)))
        )


def _is_external_table_at(folder: Folder, name: str) -> bool:
    details = {
        row.col_name: row.data_type
        for row in folder.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return (
        details["Type"] == "EXTERNAL"
        and Folder(folder.spark, details["Location"]).qualified() == folder.qualified()
    )
