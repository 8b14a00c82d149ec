"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import helpers
from wallwalk.llm.tables import SCHEMAS
from wallwalk.sources.tables import table_path

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "_score _verdict _stratum _cutoffs _lane _first _number _place _probe _entry anchor bucket class content count "
    "counts digest group hash key name payload ref row size x y"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).rstrip()


def junk(seed: int) -> str:
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 60,
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE  Two",
    "one\ntwo",
    "É é ΑΣ İ é ́e a b   c\x1cd\x85 \x00 日本語 🙂",
    "it's I'M we'll 'd ''s a.b,c!?d 12.5 x<|endoftext|>y <|ENDOFTEXT|>  \n\n  z ",
    "line\nline\nline \n\n \n \nline",
    "a b c d e f g h x a b c d e f g h",
    "ab" * 3000,
    generate_text(0, 30_000),
]
# All edge-case texts, followed by a duplicate text, a duplicate row, null IDs and an ID with two different texts.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (100, generate_text(1)),
        (101, generate_text(1)),
        (101, generate_text(1)),
        (None, generate_text(1)),
        (None, None),
        (102, "a"),
        (102, "b"),
    ],
]


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a corpus DataFrame from tuples of leading column values. The remaining columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def query(data_dir: str, statement: str) -> pa.Table:
    return helpers.query(data_dir, statement, SCHEMAS)


def load_sample_docs(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in query(data_dir, "SELECT doc_id, text FROM documents").to_pylist()
    ]


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
