"""Test operators against brute-force results on data with a hot key, ties and boundary values."""

import math
import random
from collections import namedtuple
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bankstrata.operators.bloom import (
    BROADCAST_CAPACITY,
    BloomLayout,
    prefilter_by_keys,
)
from bankstrata.operators.components import connected_components
from bankstrata.operators.dedup import earliest_per_key
from bankstrata.operators.joins import join_lookup, exclude_known_keys
from bankstrata.operators.lookback import (
    TrailingCount,
    PreviousValue,
    add_lookback_features,
)
from bankstrata.operators.quality import (
    ValidationRule,
    max_length_rules,
    not_null_rules,
    passes_rules,
    rejected,
)
from bankstrata.operators.ranking import (
    exact_percentiles,
    number_rows,
    number_rows_per_key,
)
from bankstrata.operators.sessions import merge_sessions
from bankstrata.operators.timeline import (
    Timeline,
    max_measure,
    join_as_of,
    row_count,
    sum_measure,
)
from bankstrata.operators.trailing import add_trailing_aggregates
from bankstrata.operators.validity import join_dimension_version
from tests.build import at, make_df
from tests.compare import collect_sorted_rows

Event = namedtuple("Event", "id key time value")
EVENT_SCHEMA = "id int, key string, time timestamp_ntz, value bigint"


def generate_timestamp(rng: random.Random):
    """Return a random time within a microsecond of a five-minute boundary, in 2026 or near the epoch."""
    day = rng.choice([0, 0, 0, 1, -20513])
    return at(
        day, minutes=5 * rng.randint(-40, 40), microseconds=rng.choice([0, 0, 1, -1])
    )


def generate_events(seed: int, count: int) -> list[Event]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + list("abcdefghij") + [""]
    values = [None, 1, 2, 3, 50]
    return [
        Event(i, rng.choice(keys), generate_timestamp(rng), rng.choice(values))
        for i in range(count)
    ]


EVENTS = generate_events(seed=7, count=400)


def get_key_history(key: str) -> list[Event]:
    return sorted(
        (event for event in EVENTS if event.key == key), key=lambda e: (e.time, e.id)
    )


def before(event: Event) -> list[Event]:
    history = get_key_history(event.key)
    return history[: history.index(event)]


def get_non_null_values(events) -> list[int]:
    return [event.value for event in events if event.value is not None]


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, EVENT_SCHEMA, EVENTS)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small range partitions are not merged into one."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(params=["calm", "crowded"])
def timeline(request, many_ranges):
    """Return the default timeline, or one with a per-slice row limit that only the hot key exceeds."""
    default_timeline = Timeline.by_time(["key"], "time", "id")
    return (
        replace(default_timeline, slice_rows=3)
        if request.param == "crowded"
        else default_timeline
    )


def test_only_keys_exceeding_slice_row_limit_are_treated_as_skewed(events, timeline):
    def make_flag_transform(is_skewed: bool):
        return lambda df: df.withColumn("crowded", F.lit(is_skewed))

    result_df = timeline.by_crowding(
        events, make_flag_transform(False), make_flag_transform(True)
    )
    expected = [
        (event.id, event.key == "hot" and timeline.slice_rows == 3) for event in EVENTS
    ]
    assert collect_sorted_rows(result_df, "id", "crowded") == expected


def test_neighbours_returns_previous_and_next_rows(events, timeline):
    expected = []
    for key in {event.key for event in EVENTS}:
        ids = [None, *(event.id for event in get_key_history(key)), None]
        expected += zip(ids[1:-1], ids, ids[2:])
    result_df = timeline.neighbours(events, "id").selectExpr(
        "id", "previous.id AS a", "next.id AS b"
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates(events, timeline, inclusive):
    measures = {
        "n": row_count(),
        "sum": sum_measure(F.col("value")),
        "top": max_measure(F.col("value")),
    }
    expected = []
    for event in EVENTS:
        window_events = before(event) + [event] * inclusive
        values = get_non_null_values(window_events)
        max_value = max(values, default=None)
        expected.append(
            (event.id, len(window_events) or None, sum(values) or None, max_value)
        )
    result_df = timeline.running(events, inclusive=inclusive, **measures)
    assert collect_sorted_rows(result_df, "id", *measures) == expected


def test_as_of_join_matches_latest_change(spark, events):
    changes = generate_events(seed=8, count=60)
    changes_df = make_df(spark, EVENT_SCHEMA, changes).selectExpr(
        "key", "time AS since", "id AS change"
    )

    def get_latest_change_id(event: Event) -> int | None:
        candidates = [
            (c.time, c.id)
            for c in changes
            if c.key == event.key and c.time <= event.time
        ]
        return max(candidates, default=(None, None))[1]

    result_df = join_as_of(events, changes_df, ["key"], "time", "since")
    assert collect_sorted_rows(result_df, "id", "change") == [
        (event.id, get_latest_change_id(event)) for event in EVENTS
    ]


@pytest.mark.parametrize(
    "minutes, inclusive", [(10, True), (5, False), (35, True), (1440, False)]
)
def test_trailing_aggregates(events, timeline, minutes, inclusive):
    duration = timedelta(minutes=minutes)
    expected = []
    for event in EVENTS:
        start, end = event.time - duration, event.time - timedelta.resolution * (
            not inclusive
        )
        window_events = [
            other for other in get_key_history(event.key) if start <= other.time <= end
        ]
        expected.append(
            (
                event.id,
                len(window_events) or None,
                sum(get_non_null_values(window_events)) or None,
            )
        )
    measures = {"n": row_count(), "sum": sum_measure(F.col("value"))}
    result_df = add_trailing_aggregates(
        events, timeline, duration, inclusive=inclusive, **measures
    )
    assert collect_sorted_rows(result_df, "id", *measures) == expected


def test_trailing_sum_keeps_precision_after_large_value_leaves_window(spark):
    rows = [
        ("k", at(minutes=0), 1e300),
        ("k", at(minutes=11), 0.25),
        ("k", at(minutes=12), 0.5),
    ]
    amounts_df = make_df(spark, "key string, time timestamp_ntz, value double", rows)
    timeline = Timeline.by_time(["key"], "time")
    result_df = add_trailing_aggregates(
        amounts_df, timeline, timedelta(minutes=10), sum=sum_measure(F.col("value"))
    )
    assert collect_sorted_rows(result_df, "sum") == [(0.25,), (0.75,), (1e300,)]


def test_lookback_features(events, timeline):
    max_lookback = timedelta(minutes=30)
    count_window = timedelta(minutes=10)
    expected = []
    for event in EVENTS:
        count = sum(
            event.time - count_window <= other.time <= event.time
            for other in get_key_history(event.key)
        )
        prior_values = get_non_null_values(
            other for other in before(event) if other.time >= event.time - max_lookback
        )
        expected.append((event.id, count, prior_values[-1] if prior_values else None))
    result_df = add_lookback_features(
        events,
        timeline,
        n=TrailingCount(count_window),
        last=PreviousValue(F.col("value"), max_lookback),
    )
    assert collect_sorted_rows(result_df, "id", "n", "last") == expected


def test_zero_length_windows_are_rejected(events):
    timeline = Timeline.by_time(["key"], "time", "id")
    with pytest.raises(ValueError, match="positive"):
        add_lookback_features(events, timeline, n=TrailingCount(timedelta(0)))
    with pytest.raises(ValueError, match="positive"):
        add_trailing_aggregates(events, timeline, timedelta(0), n=row_count())


def test_incremental_session_merge_matches_single_pass(events):
    gap = timedelta(minutes=30)
    expected = []
    for key in sorted({event.key for event in EVENTS}):
        for event in get_key_history(key):
            if (
                expected
                and expected[-1][0] == key
                and event.time - expected[-1][2] <= gap
            ):
                expected[-1] = (key, expected[-1][1], event.time, expected[-1][3] + 1)
            else:
                expected.append((key, event.time, event.time, 1))

    def make_event_sessions(condition: str):
        filtered_df = events.filter(condition)
        return filtered_df.selectExpr(
            "key", "time AS session_start", "time AS session_end", "1L AS n"
        )

    initial_df = merge_sessions(make_event_sessions("id < 200"), "key", gap, ["n"])
    assert (
        collect_sorted_rows(
            merge_sessions(
                initial_df.union(make_event_sessions("id >= 200")), "key", gap, ["n"]
            )
        )
        == expected
    )


def test_row_numbers_are_contiguous_across_range_partitions(events, many_ranges):
    events_desc = sorted(EVENTS, key=lambda event: (event.time, event.id), reverse=True)
    result_df = number_rows(events, [F.desc("time"), F.desc("id")], "n", start=2**33)
    assert collect_sorted_rows(result_df, "n", "id") == [
        (n, e.id) for n, e in enumerate(events_desc, 2**33)
    ]


def test_rows_are_numbered_per_key(events, many_ranges):
    result_df = number_rows_per_key(events, ["key"], ["time", "id"], "n")
    assert collect_sorted_rows(result_df, "id", "n") == [
        (event.id, len(before(event)) + 1) for event in EVENTS
    ]


def test_exact_percentiles(events, many_ranges):
    percentiles = (1, 50, 90, 100)
    expected = []
    for value, group in groupby(
        sorted(EVENTS, key=lambda e: e.value or 99), lambda e: e.value
    ):
        times = sorted(event.time for event in group)
        percentile_values = (
            times[math.ceil(len(times) * percentile / 100) - 1]
            for percentile in percentiles
        )
        expected.append((value, len(times), *percentile_values))
    assert (
        collect_sorted_rows(exact_percentiles(events, ["value"], "time", percentiles))
        == expected
    )


@pytest.mark.parametrize("short_history", [0, 12, 1000])
def test_dimension_version_join_above_and_below_history_threshold(
    spark, events, short_history
):
    rng = random.Random(9)
    versions = [
        (
            version.id,
            version.key,
            version.time,
            rng.choice([None, *[generate_timestamp(rng)] * 9]),
        )
        for version in generate_events(seed=10, count=150)
        if version.key != "a"
    ]
    schema = (
        "sk int, key string, effective_from timestamp_ntz, effective_to timestamp_ntz"
    )

    def get_effective_surrogate_keys(event: Event) -> list[int]:
        return [
            sk
            for sk, key, start, end in versions
            if key == event.key
            and start <= event.time
            and (end is None or event.time < end)
        ]

    dimension_df = make_df(spark, schema, versions)
    result_df = join_dimension_version(
        events, dimension_df, "key", "time", "sk", [], short_history
    )
    assert collect_sorted_rows(result_df, "id", "version.sk", "has_history") == [
        (
            event.id,
            max(get_effective_surrogate_keys(event), default=None),
            event.key != "a",
        )
        for event in EVENTS
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 20)),
        (11, 10),
        (7, 7),
    ]
    expected = [(node, 10) for node in (*range(10, 20), 50)] + [
        (node, 100) for node in sorted(chain)
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_extended_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_ids_df(start: int, end: int):
        return spark.range(start, end).selectExpr("concat('T', id) AS value", "id")

    layout = BloomLayout(capacity=20_000)
    keys = ["value"]
    blocks = layout.build(
        make_ids_df(10_000, 20_000),
        keys,
        base=layout.build(make_ids_df(0, 10_000), keys),
    )
    candidates_df = layout.probe(make_ids_df(0, 40_000), keys, blocks, "maybe").filter(
        "maybe"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 100


def test_prefilter_keeps_all_batch_keys_and_is_skipped_for_oversized_batches(spark):
    history_df = spark.range(5_000).selectExpr("id AS a", "nullif(id % 3, 0) AS b")
    batch_df = history_df.filter("a < 100")
    keys = ["a", "b"]
    filtered_rows = collect_sorted_rows(
        prefilter_by_keys(history_df, batch_df, keys, 100)
    )
    assert (
        set(collect_sorted_rows(batch_df)) <= set(filtered_rows)
        and len(filtered_rows) < 150
    )
    assert (
        prefilter_by_keys(history_df, batch_df, keys, BROADCAST_CAPACITY + 1).count()
        == 5_000
    )


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        (None, 1, None),
        (None, 1, "b"),
        (None, 1, "a"),
        (None, 2, ""),
        ("k", 3, None),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = earliest_per_key(
            make_df(spark, "k string, t int, v string", input_rows), ["k"], "t"
        )
        assert collect_sorted_rows(deduplicated_df) == [("k", 3, None), (None, 1, "a")]


def test_every_row_is_valid_or_rejected_with_all_failure_reasons(spark):
    rules = (
        *not_null_rules("name"),
        ValidationRule("not_positive", "n > 0"),
        *max_length_rules(name=2),
    )
    df = make_df(
        spark, "name string, n int", [("", 1), ("😀😀", 1), (None, None), ("abc", 0)]
    )
    assert collect_sorted_rows(df.filter(passes_rules(rules)), "name") == [
        ("",),
        ("😀😀",),
    ]
    assert collect_sorted_rows(rejected(df, rules), "reasons") == [
        ("name_null,not_positive",),
        ("not_positive,name_too_wide",),
    ]


def test_lookup_never_matches_null_keys_and_exclude_known_keys_is_null_safe(spark):
    df = make_df(spark, "a string, b string", [("x", None), ("x", "1"), ("y", None)])
    known_keys_df = make_df(spark, "a string, b string", [("x", None), ("x", None)])
    assert collect_sorted_rows(join_lookup(df, known_keys_df, ["a", "b"], "semi")) == []
    assert collect_sorted_rows(exclude_known_keys(df, known_keys_df, ["a", "b"])) == [
        ("x", "1"),
        ("y", None),
    ]
