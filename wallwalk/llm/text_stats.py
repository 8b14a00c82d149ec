"""Per-document text counts, the ratios derived from them for quality rules and models, and quality labels."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallwalk.llm.frames import with_join_hint, saved, utf8_bytes

REPEAT_WINDOW = 8

# The byte values included in each count. In UTF-8, every code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b
        for b in range(256)
        if not 0x80 <= b <= 0xBF and chr(b) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)

COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)

# Each measure is a ratio of two counts: (numerator, denominator).
MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "stops": ("n_stops", "word_chars"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated ``REPEAT_WINDOW``-grams, including their first occurrences."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    occurrences = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    gaps = np.diff(np.flatnonzero(occurrences > 1))
    return REPEAT_WINDOW + int(np.minimum(gaps, REPEAT_WINDOW).sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_FIELDS`` for one text. Lines are split on line feeds, and blank lines are ignored."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_doubled = sum(map(operator.eq, words, words[1:]))
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(set(words)),
        n_doubled,
        _count_repeated_words(words),
        len(lines),
        n_dup_lines,
        *class_counts.tolist(),
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct column of the ``COUNT_FIELDS``. All counts are 0 for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count_text_udf(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(text.as_py()) for text in texts], np.int64).reshape(
            -1, len(COUNT_FIELDS)
        )
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in rows.T], COUNT_FIELDS
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it repeatedly.
    return count_text_udf.asNondeterministic()(utf8_bytes(text))


def compute_measure(counts: Column, name: str) -> Column:
    """Compute the named ratio from ``MEASURES``. The result is 0 when the denominator is 0."""
    numerator, denominator = MEASURES[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def labelled_counts(
    docs: DataFrame, labels: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Materialize ``(doc_id, is_good, counts, *extra_columns)`` for the labelled documents.

    Only labels 0 and 1 are used, ids with conflicting labels are treated as unlabelled, and rows are deduplicated.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("vote"))
    consistent_labels = saved(
        mean_labels.filter("vote IN (0, 1)").selectExpr(
            "doc_id", "vote = 1 AS is_good"
        ),
        "labels",
    )
    labelled_docs = docs.select("doc_id", "text", *extra_columns).join(
        with_join_hint(consistent_labels), "doc_id"
    )
    return saved(
        labelled_docs.withColumn("counts", text_counts("text")).drop("text").distinct(),
        "labelled",
    )
