"""Parquet tables with exactly-once writes from `foreachBatch`.

Each batch is written to its own subfolder, which is then marked complete. A batch replayed after a restart is skipped
if its folder is complete and is otherwise written to a new one. Readers see only complete folders.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eigenmill.sources.storage import Folder

BATCH_ID_COLUMN = "_batch"

# A snapshot is rewritten only once the delta reaches this fraction of its row count.
_COMPACTION_RATIO = 0.25


class AppendTable:
    """An append-only table that writes each batch exactly once."""

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder.complete_children(f"{batch_id:012d}-changes-*"):
            # Spark commits a stateful query's state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._write_part(
                batch_df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")),
                batch_id,
                "changes",
            )

    def read(self) -> DataFrame:
        return self._read_parts(self.folder.complete_children("*-changes-*")).drop(
            BATCH_ID_COLUMN
        )

    def _write_part(self, df: DataFrame, batch_id: int, part_type: str) -> None:
        part = self.folder.child(f"{batch_id:012d}-{part_type}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(part.path)
        part.mark_complete()

    def _read_parts(self, parts: Sequence[Folder]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key. Keys must be non-null and unique within each batch.

    A batch writes only its own rows, so write cost does not grow with the table. Reads select each key's row with
    the highest `newest_by` values (by default, the last written). Every `merge_every` batches, the delta since the
    last snapshot is compacted into a single part, or into a new snapshot if the delta is large.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (BATCH_ID_COLUMN,),
        merge_every: int = 64,
    ):
        super().__init__(folder, schema)
        self.keys = keys
        self.newest_by = newest_by
        self.merge_every = merge_every

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            snapshot_df, delta_df = self._layers()
            if (
                snapshot_df is not None
                and delta_df.count() < _COMPACTION_RATIO * snapshot_df.count()
            ):
                self._write_part(delta_df, batch_id, "merged")
            else:
                self._write_part(self._current(), batch_id, "snapshot")

    def read(self) -> DataFrame:
        return self._current().drop(BATCH_ID_COLUMN)

    def _current(self) -> DataFrame:
        """Merge the delta into the snapshot, comparing only the snapshot rows whose keys appear in the delta."""
        snapshot_df, delta_df = self._layers()
        if snapshot_df is None:
            return delta_df
        unmatched_df, matched_df = (
            snapshot_df.join(delta_df, list(self.keys), how) for how in ("anti", "semi")
        )
        return get_latest_rows(
            delta_df.unionByName(matched_df), self.keys, self.newest_by
        ).unionByName(unmatched_df)

    def _layers(self) -> tuple[DataFrame | None, DataFrame]:
        """Return the latest snapshot, if any, and the delta: the latest row per key among those written after it."""
        parts = self.folder.complete_children("*")
        last_index_by_type = {
            part.name.split("-")[1]: i for i, part in enumerate(parts)
        }
        snapshot_df = (
            self._read_parts([parts[last_index_by_type["snapshot"]]])
            if "snapshot" in last_index_by_type
            else None
        )
        delta_parts = parts[
            max(
                last_index_by_type.get("snapshot", -1) + 1,
                last_index_by_type.get("merged", 0),
            ) :
        ]
        delta_df = self._read_parts(delta_parts)
        return snapshot_df, (
            get_latest_rows(delta_df, self.keys, self.newest_by)
            if len(delta_parts) > 1
            else delta_df
        )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key. Spark applies a group limit before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
