"""Tests for point-in-time URL blocklists and allowlists. All hosts and lists are synthetic."""

import random

from tests.helpers import at
from tests.llm.corpus import bag, with_conflicting_columns
from wallwalk.llm.url_filter import apply_url_rules, build_validity_intervals

SECONDS_PER_DAY = 86_400
CHANGES_SCHEMA = "list_name string, verdict string, pattern string, listed boolean, effective_at timestamp"


def create_timestamped_df(spark, rows: list[tuple], schema: str):
    return spark.createDataFrame(
        [
            (*row, None if day is None else at(day * SECONDS_PER_DAY))
            for *row, day in rows
        ],
        schema,
    )


def run_url_filter(spark, captures: list[tuple], changes: list[tuple]):
    captures_df = create_timestamped_df(
        spark,
        [(i, *row) for i, row in enumerate(captures)],
        "n int, url string, fetched_at timestamp",
    )
    return apply_url_rules(
        with_conflicting_columns(captures_df, "verdict", "time"),
        create_timestamped_df(spark, changes, CHANGES_SCHEMA),
    )


def test_patterns_match_subdomains_and_paths_while_listed(spark):
    changes = [
        ("spam", "block", "Bad.example", True, 10),
        ("spam", "block", "bad.example", False, 50),
        ("reviewed", "allow", "https://bad.example/good/", True, 20),
        *[
            ("spam", "block", "tie.example", listed, 0)
            for listed in (True, False, True)
        ],
        ("spam", "block", None, True, 0),
        ("spam", "block", "ok.example", True, None),
        ("spam", "maybe", "example", True, 0),
    ]
    cases = [
        ("http://bad.example/", 9.999, "unlisted"),
        ("http://bad.example/", 10, "block"),
        ("http://bad.example/", 10, "block"),
        ("HTTPS://me:pw@www.BAD.example.:8080/good?a#b", 49, "block"),
        ("http://bad.example/", 50, "unlisted"),
        ("http://notbad.example/bad.example", 30, "unlisted"),
        ("http://bad.example@ok.example/", 30, "unlisted"),
        ("http://bad.example//g%6Fod/page", 30, "allow"),
        ("http://bad.example/good/page", 15, "block"),
        ("bad.example/goodies/100%", 30, "block"),
        ("http://tie.example/" + "a/" * 5000, 10_000, "block"),
        (None, 30, "unjudged"),
        ("", 30, "unjudged"),
        ("http://ok.example/", None, "unjudged"),
    ]
    result_df = (
        run_url_filter(spark, [case[:2] for case in cases], changes)
        .orderBy("n")
        .select("verdict", "kept", "time")
    )
    assert result_df.collect() == [
        (verdict, verdict in ("allow", "unlisted"), "extra") for *_, verdict in cases
    ]


def test_verdicts_match_changelog_replay_without_python_udfs(spark):
    rng = random.Random(0)
    patterns = [
        "a.example",
        "w.a.example",
        "w.a.example/p",
        "w.a.example/p/q",
        "b.example",
    ]
    rule_lists = [("one", "block"), ("two", "block"), ("three", "allow")]
    changes = [
        (
            *rng.choice(rule_lists),
            rng.choice(patterns),
            rng.random() < 0.4,
            rng.randint(0, 120),
        )
        for _ in range(150)
    ]
    captures = [
        (f"http://{rng.choice(patterns)}/x", rng.randint(-5, 140)) for _ in range(600)
    ]
    expected = []
    for n, (url, day) in enumerate(captures):
        rule_states = {
            change[:3]: change[3]
            for change in sorted(changes, key=lambda c: (c[4], c[3]))
            if change[4] <= day
        }
        matching_rules = [
            (-len(p), verdict, name)
            for (name, verdict, p), listed in rule_states.items()
            if listed and p in url
        ]
        expected.append((n, *min(matching_rules, default=(0, "unlisted", None))[1:]))
    result_df = run_url_filter(spark, captures, changes).select(
        "n", "verdict", "list_name"
    )
    assert bag(result_df) == bag(expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_validity_intervals_end_at_next_change_regardless_of_gap(spark):
    changes = [
        ("spam", "block", "a.example", listed, day)
        for listed, day in [(True, 0), (False, 900), (True, 901)]
    ]
    durations_df = build_validity_intervals(
        create_timestamped_df(spark, changes, CHANGES_SCHEMA)
    ).selectExpr("datediff(valid_to, valid_from)")
    assert bag(durations_df) == bag([(900,), (None,)])


def test_handles_empty_captures_or_changes(spark):
    assert run_url_filter(spark, [("http://a.example", 0)], []).select(
        "verdict"
    ).collect() == [("unlisted",)]
    assert run_url_filter(
        spark, [], [("spam", "block", "a.example", True, 0)]
    ).isEmpty()
