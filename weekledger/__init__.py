"""Versioned keyed tables on plain Parquet, with jobs for maintaining a retail chain's weekly sales data."""

from weekledger.sources.quarantine import Quarantine
from weekledger.spec import TableSpec, schema_of
from weekledger.store_weeks import STORE_WEEKS
from weekledger.table.keyed_table import ConflictingCommit, HistoryExpired, KeyedTable
from weekledger.table.maintenance import compact, retain_commits
from weekledger.table.writes import delete_batch, import_history, upsert_batch

__all__ = [
    "STORE_WEEKS",
    "ConflictingCommit",
    "HistoryExpired",
    "KeyedTable",
    "Quarantine",
    "TableSpec",
    "compact",
    "delete_batch",
    "import_history",
    "retain_commits",
    "schema_of",
    "upsert_batch",
]
