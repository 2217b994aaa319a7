"""Keyed table specification: schema, key and deduplication order."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

COMMIT_TIME = "commit_time"
OP = "op"
UPSERT = "U"
DELETE = "D"

# The two directory levels above a stored table's partition directories.
WRITE_ID = "write_id"
WRITE_PART = "write_part"

_RESERVED_NAMES = (COMMIT_TIME, OP, WRITE_ID, WRITE_PART)


def sanitize_column_name(name: str) -> str:
    """Replace dots and backticks, which Spark would parse, and strip leading underscores, which mark helper columns."""
    return re.sub(r"[.`]", "_", name).lstrip("_") or "column"


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    return schema_of(**dict.fromkeys(names, StringType()))


@dataclass(frozen=True)
class TableSpec:
    """Specification of a keyed, partitioned table.

    A row is identified by its ``record_key`` within its ``partition``, so the same record key in two partitions
    identifies two rows. Duplicate keys in a batch resolve to the row with the greatest ``ordering`` values;
    the remaining columns break ties, so the result is independent of row order. ``extras`` are columns added
    from sources through schema evolution, and may be missing from a batch.
    """

    schema: StructType
    record_key: tuple[str, ...]
    partition: str
    ordering: tuple[str, ...] = ()
    extras: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in self.columns:
            if name != sanitize_column_name(name) or name.lower() in _RESERVED_NAMES:
                raise ValueError(f"{name!r} cannot be used as a column name")
        unknown_columns = [
            name
            for name in (*self.key, *self.ordering, *self.extras)
            if name not in self.columns
        ]
        if unknown_columns:
            raise ValueError(f"not in the schema: {', '.join(unknown_columns)}")
        if not self.record_key or self.partition in self.record_key:
            raise ValueError(
                "the record key needs at least one column and must not contain the partition"
            )
        if not isinstance(self.types[self.partition], (IntegralType, DateType)):
            raise ValueError("the partition column must be an integer or a date")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    @property
    def key(self) -> list[str]:
        """The full key. The partition column comes last because sorts are faster with a selective leading column."""
        return [*self.record_key, self.partition]

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def version_columns(self) -> list[str]:
        """The ordering columns that can differ between rows with the same key."""
        return [name for name in self.ordering if name not in self.key]

    @property
    def precedence(self) -> list[str]:
        """The columns used to rank rows with the same key, most significant first."""
        required_columns = (name for name in self.values if name not in self.optional)
        return [*self.version_columns, *required_columns, *sorted(self.extras)]

    @property
    def optional(self) -> list[str]:
        """The columns that default to null when missing from a source."""
        return [*self.version_columns, *self.extras]

    @property
    def history_schema(self) -> StructType:
        """The table schema plus each row's commit time and operation (upsert or delete)."""
        return schema_of(**self.types, **{COMMIT_TIME: StringType(), OP: StringType()})

    def with_columns(self, /, **types: DataType) -> TableSpec:
        """Return a copy with new columns appended and existing columns retyped in their current position."""
        return replace(self, schema=schema_of(**{**self.types, **types}))

    def ordered_by(self, **types: DataType) -> TableSpec:
        """Return a copy with additional ordering columns that determine the latest row for a key."""
        return replace(
            self.with_columns(**types),
            ordering=tuple(dict.fromkeys([*self.ordering, *types])),
        )

    def with_extras(self, types: Mapping[str, DataType]) -> TableSpec:
        """Return a copy with any new columns appended as extras, sorted by name."""
        new_columns = {
            name: types[name] for name in sorted(types) if name not in self.columns
        }
        return replace(
            self.with_columns(**new_columns), extras=(*self.extras, *new_columns)
        )

    def extra_name(self, source_name: str) -> str:
        """Return the lowercase name for an extra source column, prefixed if it collides with a base or reserved one."""
        name = sanitize_column_name(source_name.lower())
        base_columns = {
            column.lower() for column in self.columns if column not in self.extras
        }
        return (
            f"extra_{name}" if name in base_columns or name in _RESERVED_NAMES else name
        )

    def limited_to(self, present_columns: Iterable[str]) -> TableSpec:
        """Return a copy without the optional columns that are missing from ``present_columns``."""
        missing_columns = {name.lower() for name in self.optional} - {
            name.lower() for name in present_columns
        }

        def drop_missing(names: Iterable[str]) -> tuple[str, ...]:
            return tuple(name for name in names if name.lower() not in missing_columns)

        schema = StructType([self.schema[name] for name in drop_missing(self.columns)])
        return replace(
            self,
            schema=schema,
            ordering=drop_missing(self.ordering),
            extras=drop_missing(self.extras),
        )

    @property
    def content(self) -> TableSpec:
        """This spec without its version columns, which hold lineage metadata rather than business data."""
        return self.limited_to(self.extras)

    def extends(self, other: TableSpec) -> bool:
        """Return whether this spec has the same key and all the fields of ``other``, and so can read its rows."""
        return self.key == other.key and all(
            field in self.schema.fields for field in other.schema
        )

    def to_dict(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "record_key": self.record_key,
            "partition": self.partition,
            "ordering": self.ordering,
            "extras": self.extras,
        }

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        schema = StructType.fromJson(data["schema"])
        extras = tuple(data.get("extras", ()))
        return cls(
            schema,
            tuple(data["record_key"]),
            data["partition"],
            tuple(data["ordering"]),
            extras,
        )
