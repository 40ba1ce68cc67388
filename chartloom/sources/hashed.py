"""A stored table that is hash-partitioned by key.

The IDs in a batch are usually random, so they span the full key range of a sorted table. They do
determine their hash partitions, however, which lets Spark prune all other partitions.
"""

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chartloom import filesystem
from chartloom.functions.columns import column
from chartloom.sources.commits import Commit
from chartloom.sources.store import JobOutputs, StoredTable

PARTITION = "key_partition"
ROWS_PER_PARTITION = 250_000
MAX_PARTITIONS = 4096


class HashedTable(StoredTable):
    """A keyed table that supports partition pruning by key for reads and verification."""

    def __init__(
        self, outputs: JobOutputs, name: str, keys: Sequence[str], schema: StructType
    ):
        storage_schema = StructType([*schema, StructField(PARTITION, IntegerType())])
        path = f"{outputs.path}/{name}"
        super().__init__(
            outputs.spark,
            path,
            keys=keys,
            schema=storage_schema,
            partition_by=[PARTITION],
        )
        self._layout = f"{path}/_partitions"
        self._shown: list[int] | None = None

    def start_from(self, df: DataFrame, n_partitions: int | None = None) -> None:
        """Write the initial rows. The partition count is derived from the row count if omitted."""
        if not filesystem.find(self.spark, self._layout, "*"):
            target_partitions = n_partitions or math.ceil(
                df.count() / ROWS_PER_PARTITION
            )
            n_partitions = min(max(target_partitions, 1), MAX_PARTITIONS)
            filesystem.create_directory(self.spark, f"{self._layout}/{n_partitions}")
        # With multiple partitions, the write already shuffles rows by partition.
        self.replace(df, in_place=self._n_partitions() > 1)

    def partitions_of(self, df: DataFrame) -> StoredTable:
        """Return a view for reading, in full, the partitions that the keys of ``df`` hash to."""
        view = copy(self)
        if self._n_partitions() > 1:
            partition_rows = df.select(self._partition()).distinct().collect()
            view._shown = sorted(partition_id for (partition_id,) in partition_rows)
        return view

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Run ``StoredTable.read_matching`` with partition pruning."""
        return StoredTable.read_matching(self.partitions_of(df), df)

    def _n_partitions(self) -> int:
        (marker_path,) = filesystem.find(self.spark, self._layout, "*")
        return int(marker_path.rpartition("/")[2])

    def _partition(self) -> Column:
        # Cast to the schema's types, since equal numbers of different types hash differently.
        key_columns = (
            column(key).cast(self._schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(self._n_partitions())).cast("int")

    def _write(self, df: DataFrame, *args, **options) -> Commit:
        partitioned_df = df.withColumn(PARTITION, self._partition())
        if self._n_partitions() > 1:
            partitioned_df = partitioned_df.hint("rebalance", PARTITION)
        return super()._write(partitioned_df, *args, **options)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        df = super()._scan(commits)
        if self._shown is not None:
            df = df.filter(F.col(PARTITION).isin(self._shown))
        return df.drop(PARTITION)
