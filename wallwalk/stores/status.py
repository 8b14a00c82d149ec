"""Store for the latest known status of each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallwalk.functions.numeric import known
from wallwalk.stores.keyed import KeyedTable

_VALUE_TYPES = {"bumps": "bigint", "doors": "bigint", "distance": "double"}
_TRACKED_TYPES = {"ts": "timestamp", **_VALUE_TYPES}
_STATUS_SCHEMA = "run_id bigint, " + ", ".join(
    f"{name} struct<t_us: bigint, seq: bigint, value: {sql_type}>"
    for name, sql_type in _TRACKED_TYPES.items()
)


class StatusStore:
    """Stores each value with its ``(t_us, seq)`` ordering key, so an older row never overwrites a newer one."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_versions: int = KeyedTable.max_versions,
    ) -> None:
        self._table = KeyedTable(
            spark, root, "status", _STATUS_SCHEMA, ("run_id",), max_versions
        )

    def merge(self, telemetry: DataFrame) -> None:
        """Upsert the status of each run in the batch."""
        value_structs = {
            name: F.struct("t_us", "seq", F.col(name).alias("value"))
            for name in _TRACKED_TYPES
        }
        incoming_df = telemetry.select(
            "run_id",
            value_structs["ts"].alias("ts"),
            *(
                F.when(known(name), value_structs[name]).alias(name)
                for name in _VALUE_TYPES
            ),
        )
        existing_df = self._table.lookup(telemetry.select("run_id"))
        latest_values = (F.max(name).alias(name) for name in _TRACKED_TYPES)
        self._table.upsert(
            incoming_df.unionByName(existing_df).groupBy("run_id").agg(*latest_values)
        )

    def status(self) -> DataFrame:
        return self._table.read().select(
            "run_id",
            F.col("ts.seq").alias("last_seq"),
            F.col("ts.t_us").alias("last_t_us"),
            F.col("ts.value").alias("last_ts"),
            *(F.col(name)["value"].alias(name) for name in _VALUE_TYPES),
        )
