"""A copy of the robots table, updated with fitted calibrations."""

from pyspark.sql import DataFrame, SparkSession

from wallwalk.sources.tables import SCHEMAS
from wallwalk.stores.keyed import KeyedTable


class RobotStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(
            spark, root, "robots", SCHEMAS["robots"], ("robot_id",)
        )

    def recalibrate(self, robots: DataFrame, calibrations: DataFrame) -> None:
        """Upsert robots that have a fitted calibration, insert any other new robots, and leave the rest unchanged."""
        calibrated_df = robots.drop("cal_a", "cal_b").join(
            calibrations.select("robot_id", "cal_a", "cal_b"), "robot_id"
        )
        new_robots_df = robots.join(calibrations, "robot_id", "left_anti").join(
            self.robots(), "robot_id", "left_anti"
        )
        self._table.upsert(calibrated_df.unionByName(new_robots_df))

    def robots(self) -> DataFrame:
        return self._table.read()
