"""Storage layout and table accessors for the datamart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlake.functions.labels import LabelDefinition
from loanlake.operators.columns import union_all
from loanlake.sources.catalog import Source
from loanlake.sources.filesystem import FileSystem, JsonStateFile
from loanlake.sources.partitioned import PartitionedTable
from loanlake.workspace import make_scratch_path

_LABEL_COLUMNS = ["loan_id", "customer_id", "label", "label_def", "snapshot_date"]

# Write large tables without repartitioning to avoid another full shuffle. Loans with the same status and terms share
# most amounts and ratios, so clustering them improves compression.
LARGE_TABLE_OPTIONS = {
    "gather": False,
    "cluster_by": ("dpd", "installment_num", "tenure", "loan_amt"),
}


class Datamart:
    """The tables under one root directory, partitioned by ``snapshot_date`` by default."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Datamart:
        """Create an empty datamart in the cluster's shared scratch space."""
        return cls(spark, make_scratch_path(spark, "datamart"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, partition_by: str = "snapshot_date", **options
    ) -> PartitionedTable:
        """Return a table under the root, passing ``options`` through to ``PartitionedTable``."""
        return PartitionedTable(self.spark, self.path(name), partition_by, **options)

    def tables(self, folder: str) -> list[PartitionedTable]:
        """Recursively list the partitioned Parquet tables under ``folder``."""
        names = FileSystem(self.spark, self.root).children(self.path(folder))
        if "_columns.json" in names:
            return [
                self.table(folder, column)
                for column in {name.split("=")[0] for name in names if "=" in name}
            ]
        subdirs = (name for name in names if not name.startswith(("_", ".", "part-")))
        return [table for name in subdirs for table in self.tables(f"{folder}/{name}")]

    def compact(self) -> None:
        """Merge streaming updates into each table's base files."""
        for table in (
            table
            for layer in ("silver", "gold", "corrections")
            for table in self.tables(layer)
        ):
            table.compact()

    def note(self, name: str) -> JsonStateFile:
        return JsonStateFile(FileSystem(self.spark, self.root), self.path(name))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        rows.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def bronze(self, source: Source, gzip: bool = False) -> PartitionedTable:
        return self.table(
            f"bronze/{source.name}", file_format="csv", gather=False, gzip=gzip
        )

    def silver(self, source: Source) -> PartitionedTable:
        return self.table(f"silver/{source.name}", **LARGE_TABLE_OPTIONS)

    def features(self) -> PartitionedTable:
        return self.table("gold/feature_store", **LARGE_TABLE_OPTIONS)

    def labels(self, definition: LabelDefinition) -> PartitionedTable:
        """Return one definition's label table. Each has its own directory, so none can overwrite another."""
        return self.table(f"gold/label_store/label_def={definition.name}")

    def label_definitions(self) -> list[LabelDefinition]:
        """List the definitions in the label store."""
        return [
            LabelDefinition.parse(name)
            for name in self.table("gold/label_store", "label_def").partitions()
        ]

    def read_labels(self, definition: LabelDefinition | None = None) -> DataFrame:
        """Read the labels for one definition, or all by default, with the definition name as ``label_def``."""
        definitions = [definition] if definition else self.label_definitions()
        if not definitions:
            raise FileNotFoundError(f"no labels have been written below {self.root}")
        label_dfs = (
            self.labels(defn).read().withColumn("label_def", lit(defn.name))
            for defn in definitions
        )
        return union_all(label_dfs).select(_LABEL_COLUMNS)
