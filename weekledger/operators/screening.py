"""Cast incoming batches to the table schema and reject rows without a valid key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from weekledger.functions.casts import cast_or_null, lenient_date, strict_date
from weekledger.functions.values import all_not_null
from weekledger.spec import TableSpec


@dataclass(frozen=True)
class ValidatedBatch:
    """A raw batch and the casts to apply to it. Each row is either valid or rejected."""

    batch: DataFrame
    casts: Mapping[str, Column]
    required: Sequence[str]

    @property
    def valid(self) -> DataFrame:
        """The cast rows whose required fields are all non-null. Columns without a cast pass through."""
        return self.batch.withColumns(dict(self.casts)).where(
            all_not_null(self.required)
        )

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows with their raw values; ``unusable_fields`` lists missing or unparseable required fields."""
        invalid_fields = concat_ws(
            ",", *[when(self.casts[name].isNull(), name) for name in self.required]
        )
        return self.batch.withColumn("unusable_fields", invalid_fields).where(
            "unusable_fields != ''"
        )


def _build_casts(
    batch: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    parse_date: Callable[[Column], Column],
) -> dict[str, Column]:
    source_types = {field.name.lower(): field.dataType for field in batch.schema}
    missing = [
        name
        for name in columns
        if name.lower() not in source_types and name not in spec.optional
    ]
    if missing:
        raise ValueError(f"the batch lacks the columns {', '.join(missing)}")
    return {
        name: (
            cast_or_null(
                col(name), source_types[name.lower()], spec.types[name], parse_date
            )
            if name.lower() in source_types
            else lit(None).cast(spec.types[name])
        )
        for name in columns
    }


def rename_extra_columns(
    batch: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename columns with ``spec.extra_name``, unless the spec requires them or they are listed in ``keep``."""
    known_cols = {name.lower() for name in (*spec.limited_to(()).columns, *keep)}
    return batch.toDF(
        *(
            name if name.lower() in known_cols else spec.extra_name(name)
            for name in batch.columns
        )
    )


def screen_upserts(batch: DataFrame, spec: TableSpec) -> ValidatedBatch:
    """Cast and validate upsert rows. Date strings must be exactly yyyy-MM-dd; invalid measures just become null."""
    return ValidatedBatch(
        batch, _build_casts(batch, spec, spec.columns, strict_date), spec.key
    )


def screen_deletes(
    keys: DataFrame, spec: TableSpec, table_wide: bool = False
) -> ValidatedBatch:
    """Cast and validate delete keys, parsing dates leniently. ``table_wide`` deletes need no valid partition value."""
    required = spec.record_key if table_wide else spec.key
    if table_wide and spec.partition not in keys.columns:
        keys = keys.withColumn(
            spec.partition, lit(None).cast(spec.types[spec.partition])
        )
    return ValidatedBatch(
        keys, _build_casts(keys, spec, spec.key, lenient_date), required
    )
