"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time.

Each list is a changelog of ``(list_name, verdict, pattern, listed, effective_at)`` rows. ``verdict`` is ``block`` or
``allow``, and ``listed`` indicates whether the pattern was added or removed. A pattern is either a host, which also
matches its subdomains, or a host with a path, which matches everything under that path on that exact host.

The changelog is converted to validity intervals, and each capture is joined to the intervals that contain its fetch
time. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallwalk.llm.frames import saved, unique_column_name
from wallwalk.operators.joins import join_facts

PERIOD_DAYS = 7

_ENTRY_KEYS = ["pattern", "list_name", "verdict"]
# Optional scheme and userinfo, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]/]*\]|[^/?#:\\\s]*)(?::\d*)?([/\\][^?#]*)?"


def _extract_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def _extract_path_segments(url: Column) -> Column:
    path = F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.array_remove(F.split(decoded_path, r"[/\\]"), "")


def normalize_pattern(pattern: Column) -> Column:
    """Normalize to a lowercase host and decoded path, ``host/path``, with no scheme, port, query or trailing slash."""
    return F.when(
        _extract_host(pattern) != "",
        F.concat_ws("/", _extract_host(pattern), _extract_path_segments(pattern)),
    )


def _period_index(time: Column | str, period_days: int) -> Column:
    return F.floor(F.unix_seconds(time) / (period_days * 86_400))


def build_validity_intervals(
    changes: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Convert the changelog to half-open intervals ``(pattern, list_name, verdict, valid_from, valid_to)``.

    ``valid_to`` is the time of the entry's next change, or null if there is none. Changes with a null field, an
    unknown verdict or no host are dropped, duplicates count once, and an addition takes precedence over a removal with
    the same timestamp. The window is partitioned by period so that no task holds the full history of a hot entry.
    """
    valid_changes = changes.select(
        normalize_pattern(F.col("pattern")).alias("pattern"),
        "list_name",
        "verdict",
        "listed",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
    )
    valid_changes = valid_changes.dropna().filter(
        F.col("verdict").isin("block", "allow")
    )
    events = valid_changes.groupBy(*_ENTRY_KEYS, "valid_from").agg(
        F.max("listed").alias("listed")
    )
    events = events.withColumn("period", _period_index("valid_from", period_days))
    first_events = events.groupBy(*_ENTRY_KEYS, "period").agg(
        F.min("valid_from").alias("first")
    )
    first_events = first_events.withColumn(
        "next_first",
        F.lead("first").over(Window.partitionBy(*_ENTRY_KEYS).orderBy("period")),
    )
    next_in_period = F.lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEYS, "period").orderBy("valid_from")
    )
    intervals = events.join(first_events, [*_ENTRY_KEYS, "period"]).withColumn(
        "valid_to", F.coalesce(next_in_period, "next_first")
    )
    return intervals.filter("listed").select(*_ENTRY_KEYS, "valid_from", "valid_to")


def apply_url_rules(
    captures: DataFrame, changes: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Add ``verdict``, ``list_name``, ``pattern``, ``listed_since`` and ``kept`` to rows ``(url, fetched_at, ...)``.

    Among the matching entries active at fetch time, the longest pattern wins. Ties prefer ``allow`` over ``block``,
    then the first list by name. With no match, the verdict is ``unlisted``. A capture without a host or fetch time
    cannot be evaluated and gets ``unjudged``. ``kept`` is true for ``allow`` and ``unlisted``. Each input row,
    including duplicates, yields one output row, and existing columns with these names are overwritten. Either input
    may be empty.
    """
    intervals = saved(build_validity_intervals(changes, period_days), "url-intervals")
    url = F.col("url")
    time = F.col("fetched_at").cast("timestamp")
    probes = (
        captures.select(normalize_pattern(url).alias("address"), time.alias("time"))
        .dropna()
        .distinct()
    )
    matches = _join_active_intervals(
        _explode_candidate_patterns(probes, intervals), intervals, period_days
    )
    best_match = F.min(
        F.struct(-F.length("pattern"), "verdict", "list_name", "pattern", "valid_from")
    )

    join_key = unique_column_name(captures, "_probe")
    entry_col_name = unique_column_name(captures, "_entry")
    best_matches = matches.groupBy(F.struct("address", "time").alias(join_key)).agg(
        best_match.alias(entry_col_name)
    )
    probe = F.col(join_key)
    entry = F.col(entry_col_name)
    keyed_captures = captures.withColumn(
        join_key, F.struct(normalize_pattern(url).alias("address"), time.alias("time"))
    )
    is_valid = probe["address"].isNotNull() & probe["time"].isNotNull()
    verdict = F.coalesce(
        entry["verdict"], F.when(is_valid, "unlisted").otherwise("unjudged")
    )
    output_columns = {
        "verdict": verdict,
        "list_name": entry["list_name"],
        "pattern": entry["pattern"],
        "listed_since": entry["valid_from"],
        "kept": verdict.isin("allow", "unlisted"),
    }
    return (
        join_facts(keyed_captures, best_matches, join_key, "left")
        .withColumns(output_columns)
        .drop(join_key, entry_col_name)
    )


def _explode_candidate_patterns(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each probe into the host suffixes and path prefixes that could match it, up to the max listed depth."""
    host_labels = F.split(F.substring_index("pattern", "/", 1), r"\.")
    max_labels, max_parts = intervals.agg(
        F.max(F.size(host_labels)), F.max(F.size(F.split("pattern", "/")))
    ).first()
    address = F.col("address")
    host = F.substring_index("address", "/", 1)

    def build_affixes(
        text: Column, separator: str, max_depth: int | None, direction: int
    ) -> Column:
        depths = F.sequence(
            F.lit(1),
            F.least(F.size(F.split(text, f"[{separator}]")), F.lit(max_depth or 1)),
        )
        return F.transform(
            depths,
            lambda n: F.call_function(
                "substring_index", text, F.lit(separator), direction * n
            ),
        )

    patterns = F.array_union(
        build_affixes(host, ".", max_labels, -1),
        build_affixes(address, "/", max_parts, 1),
    )
    return probes.withColumn("pattern", F.explode(patterns))


def _join_active_intervals(
    probes: DataFrame, intervals: DataFrame, period_days: int
) -> DataFrame:
    """As-of join probes ``(pattern, time, ...)`` to the intervals of the same pattern that contain their time.

    Intervals are bucketed by their start and end periods. Each probe joins only the entry's latest bucket at or before
    its own period, which keeps the join fan-out small regardless of the length of the entry's history.
    """
    boundary_periods = F.array(
        _period_index("valid_from", period_days), _period_index("valid_to", period_days)
    )
    bucketed_intervals = intervals.withColumn(
        "period", F.explode(F.array_distinct(F.array_compact(boundary_periods)))
    )
    entry_periods = bucketed_intervals.groupBy(*_ENTRY_KEYS).agg(
        F.collect_set("period").alias("periods")
    )
    latest_period = F.array_max(
        F.filter("periods", lambda period: period <= _period_index("time", period_days))
    )
    bucketed_probes = (
        join_facts(probes, entry_periods, "pattern")
        .withColumn("period", latest_period)
        .drop("periods")
    )
    candidates = join_facts(
        bucketed_probes, bucketed_intervals, [*_ENTRY_KEYS, "period"]
    )
    return candidates.filter(
        "valid_from <= time AND (valid_to IS NULL OR time < valid_to)"
    )
