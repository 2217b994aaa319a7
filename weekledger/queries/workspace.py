"""Working tables and directories for the built-in jobs, initialized from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekledger.plans.locations import Locations
from weekledger.session import new_scratch_path, generate_unique_name
from weekledger.sources.csv_batches import write_csv_batches
from weekledger.sources.datasets import read_dataset
from weekledger.sources.quarantine import Quarantine
from weekledger.sources.typed_batches import write_typed_batches
from weekledger.spec import TableSpec
from weekledger.store_weeks import STORE_WEEKS
from weekledger.table.keyed_table import KeyedTable
from weekledger.table.writes import import_history

# Default historical instant for the built-in jobs.
DEFAULT_INSTANT = "20250304104111539"


class Workspace:
    """An isolated directory in shared storage and a unique catalog table name for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_scratch_path(spark, "weekledger")
        self.locations = Locations.below(self.root, generate_unique_name("store_weeks"))
        self.quarantine = Quarantine(self.locations.quarantine)

    def source(self, name: str) -> DataFrame:
        return read_dataset(self.spark, self.data_dir, name)

    def empty_table(
        self, spec: TableSpec = STORE_WEEKS, name: str | None = None
    ) -> KeyedTable:
        """Create the run's main table, or an additional table if ``name`` is given."""
        return KeyedTable.create(
            self.spark, f"{self.root}/{name}" if name else self.locations.table, spec
        )

    def stored_table(self, packed: bool = True) -> KeyedTable:
        """Create the main table and import all of ``week_history`` into it."""
        table = self.empty_table()
        import_history(table, self.source("week_history"), packed)
        return table

    def served_table(self) -> KeyedTable:
        """Create and populate the main table, then register it in the catalog."""
        table = self.stored_table()
        table.register(self.locations.catalog_name)
        return table

    def lay_out_csv(self) -> None:
        """Write ``export_rows`` as monthly CSV batches. Fields may contain line breaks."""
        write_csv_batches(self.source("export_rows"), self.locations.csv)

    def lay_out_staged(self) -> None:
        """Write ``staged_weeks`` as typed batches."""
        write_typed_batches(self.source("staged_weeks"), self.locations.typed)
