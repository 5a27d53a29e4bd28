"""Tests for reply trees and chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from bankstrata.llm.chat import (
    format_conversations,
    format_transcripts,
    extract_loss_text,
    parse_turns,
)
from bankstrata.llm.queries import conversation_round_trip, read_table
from bankstrata.llm.reply_trees import select_best_branches
from tests.build import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.shuffles import LOW_SKEW_THRESHOLD_CONF, measure_max_partition_share

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    '</turn>\n<turn role="assistant">',
    "&lt;",
    "&amp;lt; &",
    '">',
    "\\",
    "### Assistant:",
]


def collect_branch_paths(branches_df) -> dict[tuple, list[int]]:
    paths = defaultdict(list)
    for conv_id, branch, position, message_id in collect_sorted_rows(
        branches_df, "conv_id", "branch", "position", "message_id"
    ):
        assert position == len(paths[conv_id, branch])
        paths[conv_id, branch].append(message_id)
    return paths


def test_branch_ranking_matches_brute_force(spark):
    rng, rows, expected = random.Random(1), [], {}
    for conv_id in range(12):
        num_messages, max_parent_distance = 3 * conv_id + 1, conv_id % 4 + 1
        parents = {
            n: rng.randrange(max(-1, n - max_parent_distance), n)
            for n in range(num_messages)
        }
        scores = {n: float(rng.randint(-2, 2)) for n in parents}
        paths = {-1: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
            rows.append(
                (conv_id, n, None if parent < 0 else parent, scores[n], "user", "hi")
            )
        leaf_paths = [paths[n] for n in parents if n not in parents.values()]
        leaf_paths.sort(
            key=lambda path: (-sum(map(scores.get, path)), -len(path), path[-1])
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(leaf_paths[:3], start=1)
        }
    rng.shuffle(rows)
    messages_df = with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, rows))
    assert (
        collect_branch_paths(select_best_branches(messages_df, branches=3)) == expected
    )


def test_orphans_become_roots_and_cycles_are_excluded(spark):
    rows = [
        *[(1, 5, 99, None), (1, 6, 5, float("nan")), (1, 6, 5, 0.0), (1, None, 6, 9.0)],
        *[
            (2, 1, 3, 1.0),
            (2, 2, 1, 1.0),
            (2, 3, 2, 1.0),
            (2, 4, 3, 1.0),
            (2, 7, 7, 1.0),
        ],
        *[(2, 8, None, -1.0), (None, 1, None, 0.0), (None, 2, 1, 0.0)],
    ]
    actual = collect_branch_paths(
        select_best_branches(make_df(spark, MESSAGES_SCHEMA, rows), branches=5)
    )
    assert actual == {(1, 1): [5, 6], (2, 1): [8], (None, 1): [1, 2]}


def test_large_thread_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in (LOW_SKEW_THRESHOLD_CONF | shuffle_conf).items():
        session.conf.set(name, value)
    replies_df = session.range(60_000, numPartitions=8).selectExpr(
        "1 AS conv_id",
        "id AS message_id",
        "if(id > 0, 0L, NULL) AS parent_id",
        "id AS score",
    )
    branches_df = select_best_branches(replies_df, branches=2, content=[])
    assert 0 < measure_max_partition_share(branches_df) < 0.1
    assert collect_branch_paths(branches_df) == {
        (1, 1): [0, 59_999],
        (1, 2): [0, 59_998],
    }


def test_formats_highest_scoring_reply_with_loss_spans(spark):
    rows = [
        (1, 1, None, 0.0, "user", "😀?"),
        (1, 2, 1, 1.0, "assistant", "worse"),
        (1, 3, 1, 2.0, "assistant", "a < b"),
    ]
    (actual,) = format_conversations(make_df(spark, MESSAGES_SCHEMA, rows)).collect()
    assert actual.formatted == (
        '<turn role="user">😀?</turn>\n<turn role="assistant">a &lt; b</turn>\n'
    )
    assert [actual.formatted[start:end] for start, end in actual.loss_spans] == [
        "a &lt; b"
    ]
    assert actual.branch_score == 2.0


def test_adversarial_and_edge_case_texts_round_trip(spark):
    messages = [
        (role, text)
        for text in ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS
        for role in ("assistant", text)
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    formatted_col = F.col("formatted")
    parsed_df = format_transcripts(with_clashing_columns(turns_df)).select(
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, F.col("loss_spans")),
    )
    ((parsed_turns, loss_text),) = parsed_df.collect()
    assert list(map(tuple, parsed_turns)) == [
        (role or "", text or "") for role, text in messages
    ]
    assert loss_text == "".join(
        text or "" for text in ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS
    )


def test_preserves_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, None, "user", "e"),
        (1, 9, "user", "d"),
        (1, 2, "user", "c"),
        (1, 2, "user", "b"),
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [*rows, rows[3], (1, 2, "assistant", "z"), (None, 0, None, "x")],
    )
    joined_text = F.array_join(parse_turns(F.col("formatted")).text, "")
    result_df = format_transcripts(turns_df).select(
        "conv_id", joined_text.alias("said")
    )
    assert collect_sorted_rows(result_df) == [(1, "zbbcde"), (None, "x")]


def test_transcript_text_is_shuffled_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    turns_df = make_df(
        session, TURNS_SCHEMA, [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    )
    format_transcripts(turns_df).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert (
        sum("text#" in columns or "buf#" in columns for columns in exchange_inputs) == 1
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_round_trip(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_sample_conversations_round_trip(spark, corpus):
    turns_df = read_table(spark, corpus, "conversations")
    messages_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_rows(turns_df):
        messages_by_conv_id[conv_id].append((role, text))
    expected = []
    for conv_id, messages in messages_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    assert (
        collect_sorted_rows(conversation_round_trip(turns_df).drop("formatted_chars"))
        == expected
    )
