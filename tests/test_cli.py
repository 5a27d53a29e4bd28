"""End-to-end CLI tests, from topic ingestion to reporting."""

import math
from pathlib import Path

import pytest

from bankstrata import cli
from bankstrata.catalog import get_all_queries
from bankstrata.feeds import CUSTOMERS, TRANSACTIONS
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.topics import FolderTopic
from tests.build import (
    LABELS_SCHEMA,
    add_bronze,
    add_silver,
    add_customer_updates,
    at,
    make_df,
    messages,
    payment,
    update,
)
from tests.compare import collect_sorted_rows
from tests.snapshots import loaded


@pytest.fixture
def run(spark, lake):
    return lambda command, *args: cli.main([command, lake.base_path, *args], spark)


def test_pipeline_runs_end_to_end(spark, lake, run, tmp_path):
    topic_args = ("--folder", lake.path("topics"))
    events = [
        payment("T1"),
        payment("T1"),
        payment("T2", customer_id="C2"),
        payment(None),
    ]
    FolderTopic(lake.topic_archive(TRANSACTIONS)).send(messages(spark, 0, *events))
    FolderTopic(lake.topic_archive(CUSTOMERS)).send(messages(spark, 0, update("C1")))

    run("init")
    run("ingest-topic", "transactions", *topic_args)
    run("run-feed", "customers", *topic_args, "--run-time", "2026-02-01")
    run("run-batch")
    run("quarantine-bronze", "transactions")
    run("readmit-transactions")
    run("catch-up-lake", *topic_args)
    run("add-missing-customers")
    run("refresh-gold")
    run("stream", "hourly-totals", *topic_args)
    run("query", "transactions_with_customer_version")
    run("query", "job_backlog", "--output", str(tmp_path / "backlog"))
    run("query", "customer_kpis", "--date", "report_date", "2026-03-11")

    facts_df = lake.table("gold/transaction_facts").read()
    assert collect_sorted_rows(facts_df, "transaction_id", "customer_sk") == [
        ("T1", 1),
        ("T2", 2),
    ]
    assert collect_sorted_rows(
        lake.table("gold/customer_kpis").read(), "recency_days"
    ) == [(10,), (10,)]
    assert collect_sorted_rows(
        lake.table("gold/hourly_totals").read(), "transactions"
    ) == [(2,)]
    assert collect_sorted_rows(lake.table("gold/daily_activity").read()) == [
        (at().date(), 2, 2, 20.0, 1)
    ]
    assert lake.table("quarantine/transactions").read().count() == 1
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "backlog")), "waiting_rows"
        )
        == [(0,)] * 3
    )


def test_existing_silver_is_adopted_and_compacted(spark, lake, run, tmp_path):
    rows = [loaded(payment("T1"), at(day)) for day in (1, 2)]
    existing_df = create_literal_df(spark, rows, TRANSACTIONS.silver)
    existing_df.write.parquet(
        str(tmp_path / "old"), partitionBy=["year", "month", "day"]
    )
    run("adopt-silver", "transactions", str(tmp_path / "old"))
    run("compact-silver", "transactions")
    assert collect_sorted_rows(
        lake.silver(TRANSACTIONS).read(), "processed_timestamp"
    ) == [(at(1),)]


def test_replaced_folders_are_listed_for_retention(lake, run, capsys):
    add_customer_updates(lake, at(1), update("C1"))
    run("catch-up-dimension")
    replaced_files = lake.dimension.read().inputFiles()
    run("repair-dimension")
    run("unused-folders", "warehouse/customer_dim")
    (folder,) = capsys.readouterr().out.split()
    unused_file_names = {file.name for file in Path(folder).rglob("*.parquet")}
    assert unused_file_names == {Path(file).name for file in replaced_files}


def test_finite_amounts_flag_applies_to_quarantine_and_rebuild(lake, run):
    add_bronze(
        lake, TRANSACTIONS, at(1), payment("T1"), payment("NAN", amount=math.nan)
    )
    for command in ("load-silver", "quarantine-bronze", "rebuild-silver"):
        run(command, "transactions", "--finite-amounts")
    assert collect_sorted_rows(lake.silver(TRANSACTIONS).read(), "transaction_id") == [
        ("T1",)
    ]
    quarantined_df = lake.table("quarantine/transactions").read()
    assert collect_sorted_rows(quarantined_df, "transaction_id", "reasons") == [
        ("NAN", "amount_not_finite")
    ]


def test_backfill_creates_one_version_per_run_and_rejects_reruns(
    spark, lake, run, tmp_path
):
    export_topic = FolderTopic(str(tmp_path / "export"))
    export_topic.send(
        messages(spark, 0, update("C1"), update("C1", at(seconds=1), city="Agra"))
    )
    args = ("customers", export_topic.path, "2026-03-02", "2026-03-01T05:30:01+05:30")
    run("backfill-feed", *args)
    with pytest.raises(FileExistsError):
        run("backfill-feed", *args)
    versions = collect_sorted_rows(lake.dimension.read(), "effective_from", "city")
    assert versions == [(at(seconds=1), "Pune"), (at(1), "Agra")]


def test_models_are_persisted_and_reused_across_runs(spark, lake, run, tmp_path):
    def make_payments(prefix: str, *amounts: float) -> list[dict]:
        keys = (f"{prefix}{index}" for index in range(len(amounts)))
        return [
            payment(key, customer_id=key, amount=amount)
            for key, amount in zip(keys, amounts)
        ]

    add_silver(
        lake, TRANSACTIONS, at(1), *make_payments("T", 5.0, 9.0, 80_000.0, 90_000.0)
    )
    labels = [(f"T{index}", index >= 2, at(2)) for index in range(4)]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(str(tmp_path / "verdicts"))
    run("add-verdicts", str(tmp_path / "verdicts"))
    run("train-fraud-model", "--run-time", at(3).isoformat())
    run("segment-customers")

    add_silver(lake, TRANSACTIONS, at(4), *make_payments("NEW", 5.0, 90_000.0))
    run("score-transactions", "--since", at(3).isoformat())
    run("segment-customers", "--keep-model")
    scores = dict(
        collect_sorted_rows(
            lake.table("gold/fraud_scores").read(), "transaction_id", "fraud_score"
        )
    )
    assert scores.keys() == {"NEW0", "NEW1"} and scores["NEW0"] < 0.5 < scores["NEW1"]
    segments = dict(
        collect_sorted_rows(
            lake.table("gold/customer_segments").read(), "customer_id", "segment"
        )
    )
    assert segments["NEW0"] == segments["T0"] != segments["T3"] == segments["NEW1"]


def test_query_help_includes_every_query_summary(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__.splitlines()[0] in help_text
        for query in get_all_queries().values()
    )
