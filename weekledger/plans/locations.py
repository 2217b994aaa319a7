"""Storage locations for a deployment."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Locations:
    """The pipeline's data directories, as URIs on any file system, and the table's name in the SQL catalog."""

    csv: str
    typed: str
    table: str
    quarantine: str
    catalog_name: str

    @classmethod
    def below(cls, root: str, catalog_name: str) -> Locations:
        return cls(
            f"{root}/csv",
            f"{root}/typed",
            f"{root}/table",
            f"{root}/quarantine",
            catalog_name,
        )
