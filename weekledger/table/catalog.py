"""Register keyed tables in the Spark catalog so they can be queried in SQL without this library.

A table registered as ``weeks`` can be read as::

    SELECT * FROM weeks                                -- the current rows
    SELECT * FROM weeks_as_of('20250304104111539')     -- the rows at a past instant
    SELECT * FROM weeks_since('20250304104111539')     -- current rows written after an instant
    SELECT * FROM weeks_history                        -- all change rows

These are views and SQL functions over the external table ``weeks_files``. They are permanent objects, visible to
every session that shares the metastore. All of them read through the view ``weeks_layers``, which lists the
table's folders, so a commit becomes visible atomically when that view is altered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from weekledger.functions.instants import BEFORE_ALL_COMMITS, INSTANT_PATTERN
from weekledger.sources.storage import Folder
from weekledger.spec import COMMIT_TIME, OP, UPSERT, WRITE_ID, WRITE_PART, TableSpec
from weekledger.table.manifest import Kind, Layers, Manifest, Segment
from weekledger.table.segments import commit_time_sql, get_file_schema

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.){0,2}[A-Za-z_]\w*", re.ASCII)


def validate_table_name(name: str) -> str:
    """Return the table name, or raise ``ValueError`` if it cannot be used unquoted in SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def sql_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return a catalog table's storage location, or None for a view or an unknown name."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return (
        Folder(spark, unquote(details["Location"])).uri
        if "Location" in details
        else None
    )


def check_name_available(spark: SparkSession, name: str, data_location: str) -> None:
    """Raise ``ValueError`` if the name is used by anything other than the keyed table at ``data_location``."""
    existing_location = get_table_location(spark, f"{validate_table_name(name)}_files")
    identifiers = (name, f"{name}_history", f"{name}_layers", f"{name}_files")
    if existing_location != data_location and any(
        spark.catalog.tableExists(identifier) for identifier in identifiers
    ):
        raise ValueError(f"the name {name} belongs to another table")


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str],
    location: str,
) -> None:
    """Create an external Parquet table if it does not exist. Dropping the table or a partition deletes no files."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_column_definitions_sql(schema)}) USING parquet "
        f"PARTITIONED BY ({_column_list_sql(partition_by)}) LOCATION {sql_text(location)}"
    )


def get_registered_partitions(spark: SparkSession, name: str) -> set[tuple[str, ...]]:
    """Return the values of each partition registered in the catalog."""
    partition_specs = (
        row[0].split("/") for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    )
    return {
        tuple(level.partition("=")[2] for level in levels) for levels in partition_specs
    }


def sync_catalog(spark: SparkSession, manifest: Manifest, data_location: str) -> None:
    """Sync the catalog with a manifest, creating any missing objects."""
    name = validate_table_name(manifest.catalog_name)
    spec = manifest.spec
    # The main view is created last, so if its schema is current, all the other objects' schemas are too.
    is_schema_current = spark.catalog.tableExists(name) and _get_column_names(
        spark, name
    ) == [*spec.columns, COMMIT_TIME]
    if not is_schema_current:
        _create_or_evolve_files_table(spark, name, spec, data_location)
    _register_folders(spark, manifest)
    spark.sql(
        f"{'ALTER' if is_schema_current else 'CREATE OR REPLACE'} VIEW {name}_layers AS {_layers_sql(manifest)}"
    )

    if not is_schema_current or manifest.floor != BEFORE_ALL_COMMITS:
        for suffix, comparison in (("as_of", "<="), ("since", ">")):
            query = _snapshot_sql(
                name,
                spec,
                f"{COMMIT_TIME} {comparison} {_validated_instant_sql(manifest)}",
            )
            spark.sql(
                f"CREATE OR REPLACE FUNCTION {name}_{suffix}(_instant STRING) RETURNS TABLE RETURN {query}"
            )
    if not is_schema_current:
        history_columns = _column_list_sql(spec.history_schema.fieldNames())
        spark.sql(
            f"CREATE OR REPLACE VIEW {name}_history AS SELECT {history_columns} FROM {name}_layers"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {_snapshot_sql(name, spec, 'true')}"
        )


def _column_list_sql(columns: Iterable[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _column_definitions_sql(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )


def _get_column_names(spark: SparkSession, name: str) -> list[str]:
    return [row[0] for row in spark.sql(f"SHOW COLUMNS IN {name}").collect()]


def _create_or_evolve_files_table(
    spark: SparkSession, name: str, spec: TableSpec, data_location: str
) -> None:
    files_table = f"{name}_files"
    create_external_table(
        spark,
        files_table,
        get_file_schema(spec),
        [WRITE_ID, WRITE_PART, spec.partition],
        data_location,
    )
    existing_columns = _get_column_names(spark, files_table)
    if new_fields := [
        field for field in spec.schema if field.name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {files_table} ADD COLUMNS ({_column_definitions_sql(new_fields)})"
        )


def _get_active_folders(manifest: Manifest) -> set[tuple[str, ...]]:
    return {segment.folder for segment in manifest.segments}


def _build_partition_clauses(
    folders: Iterable[tuple[str, ...]], spec: TableSpec
) -> list[str]:
    return [
        f"PARTITION ({WRITE_ID} = '{write_id}', {WRITE_PART} = '{part}', `{spec.partition}` = '{partition}')"
        for write_id, part, partition in sorted(folders)
    ]


def _register_folders(spark: SparkSession, manifest: Manifest) -> None:
    files_table = f"{manifest.catalog_name}_files"
    if clauses := _build_partition_clauses(
        _get_active_folders(manifest) - get_registered_partitions(spark, files_table),
        manifest.spec,
    ):
        spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {' '.join(clauses)}")


def unregister_stale_folders(
    spark: SparkSession, manifest: Manifest, registered_folders: set[tuple[str, ...]]
) -> None:
    """Drop the catalog partitions of registered folders that are not active in the manifest."""
    if clauses := _build_partition_clauses(
        registered_folders - _get_active_folders(manifest), manifest.spec
    ):
        spark.sql(
            f"ALTER TABLE {manifest.catalog_name}_files DROP IF EXISTS {', '.join(clauses)}"
        )


def _layers_sql(manifest: Manifest) -> str:
    """Build a query for all change rows, each tagged with the ``_layer`` of its folder.

    The predicates use only partition columns. The simple ones can be pushed down to the metastore; the last one
    selects the exact folders.
    """
    spec = manifest.spec

    def in_list_sql(values: Iterable[str]) -> str:
        return ", ".join(dict.fromkeys(values)) or "NULL"

    def select_segments_sql(
        segments: Sequence[Segment], commit_time_expr: str, layer: str
    ) -> str:
        write_ids = in_list_sql(sql_text(segment.write_id) for segment in segments)
        partition_type = spec.types[spec.partition].simpleString()
        partitions = in_list_sql(
            f"CAST('{segment.partition}' AS {partition_type})" for segment in segments
        )
        folders = in_list_sql(
            f"'{segment.write_id}/{segment.part}/{segment.partition}'"
            for segment in segments
        )
        return f"""
            SELECT {_column_list_sql(spec.columns)}, {commit_time_expr} AS {COMMIT_TIME}, {OP}, '{layer}' AS _layer
            FROM {manifest.catalog_name}_files
            WHERE {WRITE_ID} IN ({write_ids}) AND `{spec.partition}` IN ({partitions})
              AND concat({WRITE_ID}, '/', {WRITE_PART}, '/', `{spec.partition}`) IN ({folders})"""

    queries = []
    for layer, segments in Layers.of(manifest.segments)._asdict().items():
        if timestamped_segments := [
            segment for segment in segments if segment.kind is not Kind.COMMIT
        ]:
            queries.append(
                select_segments_sql(timestamped_segments, COMMIT_TIME, layer)
            )
        if commit_segments := [
            segment for segment in segments if segment.kind is Kind.COMMIT
        ]:
            queries.append(
                select_segments_sql(
                    commit_segments, commit_time_sql(commit_segments), layer
                )
            )
    return " UNION ALL ".join(queries) or select_segments_sql([], COMMIT_TIME, "alone")


def _snapshot_sql(name: str, spec: TableSpec, condition: str) -> str:
    """Build a snapshot query with the same plan as ``KeyedTable.snapshot``."""

    def select_layers_sql(*layers: str) -> str:
        return f"(SELECT * FROM {name}_layers WHERE _layer IN ({', '.join(map(sql_text, layers))}) AND {condition})"

    columns = _column_list_sql([*spec.columns, COMMIT_TIME])
    key = _column_list_sql(spec.key)
    return f"""
        SELECT {columns} FROM (
            SELECT {columns}, {OP} FROM {select_layers_sql("alone")}
            UNION ALL
            SELECT {columns}, {OP} FROM {select_layers_sql("bottom")} LEFT ANTI JOIN {select_layers_sql("top")} USING ({key})
            UNION ALL
            SELECT {columns}, {OP} FROM (
                SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {COMMIT_TIME} DESC) AS _rank
                FROM {select_layers_sql("top", "mixed")}
            ) WHERE _rank = 1
        ) WHERE {OP} = '{UPSERT}'"""


def _validated_instant_sql(manifest: Manifest) -> str:
    is_valid = (
        f"_instant RLIKE '^{INSTANT_PATTERN}$' AND _instant >= '{manifest.floor}'"
    )
    return f"if({is_valid}, _instant, raise_error('the instant must be 17 digits and not before {manifest.floor}'))"
