"""Warehouse directory for the feature table, model registry and job outputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import FEATURE_KEY, FEATURE_ROW_COLUMNS, build_ddl_schema
from seriesforge.ml.registry import REGISTRY_TABLE, ModelRegistry
from seriesforge.operators.changes import PeriodReader, make_period_reader
from seriesforge.sources.tables import read_table
from seriesforge.storage.keyed_table import KeyedTable, TableSpec
from seriesforge.workspace import new_folder

# Jobs never read the system clock, so reruns are deterministic. Schedulers pass their own time.
DEFAULT_AS_OF = datetime(2024, 3, 31, 12)
DEFAULT_RUN_DATE = DEFAULT_AS_OF.date()

FEATURE_TABLE = TableSpec(
    "aqi_features",
    build_ddl_schema(FEATURE_ROW_COLUMNS),
    FEATURE_KEY,
    "datetime",
    version=7,
)


class Warehouse:
    """Writable storage for jobs. Landed tables are immutable and copied here on first write."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self._spark = spark
        self._data_dir = data_dir
        self.root = root or new_folder(spark, "warehouse")

    def output(self, name: str) -> str:
        """Return the directory path for the named output."""
        return f"{self.root}/outputs/{name}"

    def feature_table(self, start_empty: bool = False) -> KeyedTable:
        """Return the writable feature table, seeded by default from ``feature_store`` if empty."""
        table = KeyedTable.get_or_create(self._spark, self.root, FEATURE_TABLE)
        if table.is_empty() and not start_empty:
            table.upsert(self.landed("feature_store"))
        return table

    def registry(self, start_empty: bool = False) -> ModelRegistry:
        """Return the writable registry, seeded by default from ``model_versions`` if empty."""
        registry = ModelRegistry(self._spark, self.root)
        if registry.is_empty() and not start_empty:
            registry.import_versions(self.landed("model_versions"))
        return registry

    def feature_rows(self) -> DataFrame:
        """Read the feature table, falling back to the landed table if it is missing or empty."""
        return self.feature_reader()()

    def feature_reader(self) -> PeriodReader:
        """Return a time range reader for ``feature_rows``, pinned to the current snapshot."""
        table = self._written(FEATURE_TABLE)
        return (
            table.read
            if table
            else make_period_reader(self.landed("feature_store"), "datetime")
        )

    def model_versions(self) -> DataFrame:
        """Read the registry, falling back to the landed table if it is missing or empty."""
        table = self._written(REGISTRY_TABLE)
        return table.read() if table else self.landed("model_versions")

    def landed(self, name: str) -> DataFrame:
        """Read a source table from the landing directory."""
        return read_table(self._spark, self._data_dir, name)

    def _written(self, spec: TableSpec) -> KeyedTable | None:
        table = KeyedTable.find(self._spark, self.root, spec.name, spec.version)
        return None if table is None or table.is_empty() else table
