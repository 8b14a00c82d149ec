"""Helpers for small literal tables and for densifying results to one row per combination of values."""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def explode_literal_rows(
    rows: Iterable[Sequence[object]], schema: StructType | str
) -> Column:
    """Return a generator expression that cross joins each input row with a small set of literal ``rows``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return F.inline(
        F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small single-partition DataFrame. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literal_rows(rows, schema))


def complete_grid(
    counts: DataFrame, domains: Mapping[str, Sequence[object]], zero: Sequence[str]
) -> DataFrame:
    """Return one row per combination of ``domains``. Missing ones get 0 in the ``zero`` columns and null elsewhere."""
    schema = StructType([counts.schema[name] for name in domains])
    grid = create_literal_df(
        counts.sparkSession, itertools.product(*domains.values()), schema
    )
    return grid.join(counts, list(domains), "left").fillna(0, list(zero))
