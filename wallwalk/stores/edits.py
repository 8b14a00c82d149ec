"""Storage for each robot's manually tuned CPT cells."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.functions.numeric import known
from wallwalk.models.tuned import ROBOT_CELL_KEYS, get_latest_edits
from wallwalk.stores.keyed import KeyedTable

_CELLS_SCHEMA = "robot_id bigint, cpt string, parents string, outcome string, weight double, edit_id bigint, edited_at timestamp"


class TunedCellStore:
    """Stores the latest edit for each cell. Merges are idempotent and independent of batch order.

    Deletes are stored as tombstones, so that an older, late-arriving edit cannot restore a deleted cell.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_versions: int = KeyedTable.max_versions,
    ) -> None:
        self._table = KeyedTable(
            spark, root, "cells", _CELLS_SCHEMA, ROBOT_CELL_KEYS, max_versions
        )

    def merge(self, edits: DataFrame) -> None:
        """Insert, update and delete cells. Only edits that supersede the stored edit are written."""
        existing_df = self._table.lookup(edits.select(*ROBOT_CELL_KEYS))
        latest_df = get_latest_edits(
            edits.select(*existing_df.columns).unionByName(existing_df)
        )
        self._table.upsert(latest_df.join(existing_df, "edit_id", "left_anti"))

    def cells(self) -> DataFrame:
        return self._table.read().filter(known("weight"))
