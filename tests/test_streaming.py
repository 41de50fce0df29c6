"""Tests for streaming jobs. Each job reads several files, crashes before checkpointing a batch, and restarts."""

import os
import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow import Table
from tallyflow.jobs.specification import load_specification_sql
from tallyflow.sources.datasets import read_dataset
from tallyflow.streaming import Feed
from tallyflow.streaming.corrections import (
    ChangeFeed,
    CorrectionsArchive,
    CorrectionScreening,
    DailyCorrections,
    LateCorrections,
    LatestCorrections,
)
from tallyflow.streaming.population import HistoryIngest, SexTotalMonitor
from tests.awkward import write_dataset
from tests.support import (
    assert_rows_equal,
    number,
    get_physical_plan,
    query_duckdb,
    collect_rows,
)

ID = 0
ISSUED = 1
RECEIVED = 2
FIGURE = slice(3, 7)
PROVINCE = 4
TOTAL = 7


@pytest.fixture
def corrections(awkward_dir):
    """Return deduplicated corrections ordered by receipt time."""
    return query_duckdb(
        awkward_dir,
        "SELECT DISTINCT * FROM corrections ORDER BY received_at, correction_id",
    )


def write_landing_files(landing_dir, dataset, batches):
    landing_dir.mkdir()
    for index, rows in enumerate(batches):
        write_dataset(landing_dir, dataset, rows)
        os.utime(
            (landing_dir / f"{dataset}.parquet").rename(
                landing_dir / f"{index}.parquet"
            ),
            (index + 1,) * 2,
        )
    return landing_dir


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Return a runner that streams three files, crashing the job once after each table write in the second batch."""

    def run(job, dataset, batches):
        landing_dir = write_landing_files(tmp_path / "landing", dataset, batches)
        original_commit, crashes = Table._commit, []

        def commit_and_crash(table, *args):
            version = original_commit(table, *args)
            if version.version == 1:
                crashes.append(version)
                raise SystemError("made to crash")
            return version

        monkeypatch.setattr(Table, "_commit", commit_and_crash)
        for _ in range(5):
            try:
                job.start(Feed(str(landing_dir), max_files=1)).awaitTermination()
                assert crashes
                return job.read()
            except StreamingQueryException as error:
                assert "made to crash" in str(error)
        raise AssertionError("the job never finished")

    return run


def make_shuffled_batches(rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return shuffled[::3], shuffled[1::3], shuffled[2::3]


def with_late_duplicates(batches):
    first, second, third = batches
    return (
        first + first[:5],
        second + first[:40] + second[:5],
        third + first[30:60] + second[-20:],
    )


def make_ordered_batches(rows):
    return with_late_duplicates((rows[:130], rows[130:260], rows[260:]))


def test_history_ingest_writes_each_row_exactly_once(
    spark, awkward_dir, tmp_path, replay
):
    rows = query_duckdb(awkward_dir, "FROM muni_population")
    result = replay(
        HistoryIngest(spark, str(tmp_path / "out"), "2026-01-15"),
        "muni_population",
        make_shuffled_batches(rows),
    )
    historic_rows = [(*row, "demography", date(2026, 1, 15)) for row in rows]
    sex_breakdown_rows = [
        row for row in historic_rows if row[3] not in (None, "Ambos sexos")
    ]
    assert_rows_equal(
        result,
        [("historic", *row) for row in historic_rows]
        + [("raw", *row) for row in sex_breakdown_rows],
    )


def test_findings_are_deleted_when_later_rows_complete_group(
    spark, awkward_dir, tmp_path, replay
):
    job = SexTotalMonitor(spark, str(tmp_path / "out"))
    findings_df = replay(
        job,
        "muni_population",
        make_shuffled_batches(query_duckdb(awkward_dir, "FROM muni_population")),
    )
    assert_rows_equal(
        findings_df,
        [
            row
            for row in query_duckdb(awkward_dir, load_specification_sql("sex_groups"))
            if row[-1]
        ],
    )
    assert job.findings.history().where("rows_deleted > 0").count() == 2


def test_archive_deduplicates_corrections(spark, corrections, tmp_path, replay):
    batches = with_late_duplicates(make_shuffled_batches(corrections))
    assert_rows_equal(
        replay(
            CorrectionsArchive(spark, str(tmp_path / "out")), "corrections", batches
        ),
        corrections,
    )


def test_stream_compacts_table_between_batches(spark, corrections, tmp_path, replay):
    job = CorrectionsArchive(spark, str(tmp_path / "out"), compact_every=2)
    assert_rows_equal(
        replay(
            job, "corrections", with_late_duplicates(make_shuffled_batches(corrections))
        ),
        corrections,
    )
    assert job.table("archive").history().where("operation = 'COMPACT'").count() == 1


def test_late_row_does_not_overwrite_newer_correction(
    spark, corrections, tmp_path, replay
):
    sorted_rows = sorted(
        corrections,
        key=lambda row: (row[ISSUED] is not None, row[ISSUED] or 0, row[ID]),
    )
    latest_by_key = {
        row[FIGURE]: (row[TOTAL], row[ISSUED], row[ID])
        for row in sorted_rows
        if None not in row[FIGURE]
    }
    job = LatestCorrections(spark, str(tmp_path / "out"))
    batches = with_late_duplicates(make_shuffled_batches(corrections))
    assert_rows_equal(
        replay(job, "corrections", batches),
        [(*key, *values) for key, values in latest_by_key.items()],
    )
    assert_rows_equal(
        job.table("set_aside").read(),
        [row for row in corrections if None in row[FIGURE]],
    )


def test_late_rows_are_counted_by_issue_date(spark, corrections, tmp_path, replay):
    def count_by_key(rows):
        return Counter((row[ISSUED].date(), row[PROVINCE]) for row in rows)

    dated_rows = [row for row in corrections if row[ISSUED]]
    withdrawn_counts = count_by_key(row for row in dated_rows if row[TOTAL] is None)
    late_counts = count_by_key(
        row for row in dated_rows if row[RECEIVED] - row[ISSUED] > timedelta(hours=24)
    )
    batches = with_late_duplicates(make_shuffled_batches(corrections))
    daily_df = replay(
        DailyCorrections(spark, str(tmp_path / "out")), "corrections", batches
    )
    assert_rows_equal(
        daily_df,
        [
            (*key, n, withdrawn_counts[key], late_counts[key])
            for key, n in count_by_key(dated_rows).items()
        ],
    )


def test_change_feed_emits_inserts_updates_and_deletes_per_key(
    spark, corrections, tmp_path, replay
):
    totals_by_key, expected = {}, []
    for row in corrections:
        old = totals_by_key.get(row[FIGURE])
        new = row[TOTAL]
        if None not in row[FIGURE] and old != new:
            change_type = (
                "NUEVO" if old is None else "ELIMINADO" if new is None else "MODIFICADO"
            )
            expected.append((row[ID], *row[FIGURE], old, new, change_type))
        totals_by_key[row[FIGURE]] = new
    assert_rows_equal(
        replay(
            ChangeFeed(spark, str(tmp_path / "out")),
            "corrections",
            make_ordered_batches(corrections),
        ),
        expected,
    )


def test_corrections_behind_watermark_are_routed_to_late_output(
    spark, corrections, tmp_path, replay
):
    max_issued_at, late_rows = None, []
    for row in corrections:
        if (
            row[ISSUED]
            and max_issued_at
            and max_issued_at - row[ISSUED] > timedelta(hours=168)
        ):
            late_rows.append((*row[:3], max_issued_at))
        max_issued_at = max(filter(None, (max_issued_at, row[ISSUED])), default=None)
    job = LateCorrections(spark, str(tmp_path / "out"))
    assert_rows_equal(
        replay(job, "corrections", make_ordered_batches(corrections)), late_rows
    )
    on_time_ids = {row[ID] for row in corrections} - {row[ID] for row in late_rows}
    assert_rows_equal(
        job.table("on_time").read().select("correction_id"),
        [(correction_id,) for correction_id in on_time_ids],
    )
    assert_rows_equal(
        job.routes(),
        [
            (*row[:3], "on_time" if row[ID] in on_time_ids else "late")
            for row in corrections
        ],
    )


def test_corrections_are_validated_against_published_figures(
    spark, awkward_dir, corrections, tmp_path, replay
):
    figures = query_duckdb(awkward_dir, load_specification_sql("muni_figures"))
    published_by_key = {row[:4]: row[4] for row in figures if None not in row[:4]}

    def make_expected_row(row):
        corrected = number(row[TOTAL])
        baseline = published_by_key.get(row[FIGURE])
        verdicts = {
            "unknown_key": row[FIGURE] not in published_by_key,
            "withdrawn": row[TOTAL] is None,
            "unreadable": corrected is None,
            "no_baseline": baseline is None,
            "suspect": abs((corrected or 0) - (baseline or 0)) * 10
            > max(50, abs(baseline or 0)),
            "accepted": True,
        }
        return (
            row[ID],
            corrected,
            baseline,
            next(verdict for verdict, applies in verdicts.items() if applies),
        )

    job = CorrectionScreening(
        spark,
        str(tmp_path / "out"),
        read_dataset(spark, awkward_dir, "muni_population"),
    )
    assert_rows_equal(
        replay(
            job, "corrections", with_late_duplicates(make_shuffled_batches(corrections))
        ),
        map(make_expected_row, corrections),
    )
    single_correction_df = read_dataset(spark, awkward_dir, "corrections").where(
        f"correction_id = {corrections[0][ID]}"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*part#",
        get_physical_plan(job.baseline_for(single_correction_df)),
    )


@pytest.mark.parametrize("kind", [ChangeFeed, LateCorrections])
def test_ordered_jobs_are_independent_of_batch_size_and_reject_out_of_order_input(
    spark, corrections, tmp_path, kind
):
    def run(name, batches, max_files):
        job = kind(spark, str(tmp_path / name))
        query = job.start(
            Feed(
                str(
                    write_landing_files(
                        tmp_path / f"{name}-landing", "corrections", batches
                    )
                ),
                max_files=max_files,
            )
        )
        query.awaitTermination()
        assert not re.search("Arrow|Python|Pandas", query._jsq.explainInternal(False))
        return job.read()

    assert_rows_equal(
        run("in pairs", make_ordered_batches(corrections), 2),
        collect_rows(run("at once", make_ordered_batches(corrections), 1_000)),
    )
    with pytest.raises(StreamingQueryException, match="received before"):
        run("swapped", [corrections[200:], corrections[:200]], 1)
    job = kind(spark, str(tmp_path / "swapped"), set_aside=True)
    job.start(Feed(str(tmp_path / "swapped-landing"))).awaitTermination()
    quarantined_ids = {
        correction_id
        for (correction_id,) in collect_rows(
            job.table("out_of_order").read().select("correction_id")
        )
    }
    assert quarantined_ids == {
        row[ID]
        for row in corrections[:200]
        if kind is LateCorrections or None not in row[FIGURE]
    }
    assert job.read().where(f"correction_id IN {tuple(quarantined_ids)}").isEmpty()
