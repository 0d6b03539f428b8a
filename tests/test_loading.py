from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spend_outlook import (
    Customer,
    Customers,
    RunOptions,
    Smoothing,
    Task,
    read_monthly_spend,
    schemas,
    storage,
)
from spend_outlook.columns import first_day
from spend_outlook.jobs import tasks
from spend_outlook.jobs.loading import (
    CostTable,
    LandedCharges,
    LoadedDelivery,
    MergeCounts,
    ModelStates,
    MonthlyTotals,
)
from spend_outlook.sources import read_table
from tests import textbook
from tests.samples import (
    COSTS,
    FAILURE_MESSAGE,
    GAP,
    OPEN_MONTH,
    to_multiset,
    with_read_counter,
    inject_failure,
    make_df,
    make_monthly_totals,
    stopped_at_commit,
)

NOW = datetime(2024, 5, 1)
STAGED_ROWS = [
    (1, 6, "aws", 10, 202403, "1"),
    (2, 6, "aws", 10, 202403, "unreadable"),
    (3, 7, "aws", 10, 202403, " 2.50 "),
    (4, 500, "gcp", 11, 202405, "3e1"),
    (5, 500, "gcp", 11, 202413, "99"),
    (6, None, "gcp", 11, 202405, "$99"),
]


def test_landing_splits_valid_and_rejected_rows_and_reads_only_requested_provider(
    spark, company, tmp_path
):
    landed = LandedCharges(spark, str(tmp_path))
    for _ in range(2):
        charges_df, rows_read = with_read_counter(
            read_table(spark, company, "chargeback")
        )
        landed.land(charges_df)
        assert rows_read.value == len(COSTS)
    with stopped_at_commit():
        landed.land(charges_df.limit(1))

    rejects_df = landed.rejects().select("csp", "month", "reason")
    assert to_multiset(rejects_df) == to_multiset(
        [(None, "202401", "no_provider"), ("aws", None, "no_month")]
    )
    assert landed.usable().count() == len(COSTS) - 2
    assert landed.usable("aws").count() == 9
    assert all("/provider=AWS/" in path for path in landed.usable("aws").inputFiles())


def test_landed_and_raw_sources_produce_same_monthly_spend(spark, company, tmp_path):
    landed = LandedCharges(spark, str(tmp_path))
    landed.land(read_table(spark, company, "chargeback"))
    source = {
        table: read_table(spark, company, table)
        for table in ("business_units", "bu_hierarchy")
    }
    source["chargeback"] = landed.usable()
    customers = Customers(
        [Customer("landed", source, ""), Customer("raw", company, "")]
    )
    landed_spend, raw_spend = (
        read_monthly_spend(spark, customers, name, "aws", RunOptions(OPEN_MONTH))
        for name in customers
    )
    assert to_multiset(landed_spend) == to_multiset(raw_spend)


def test_load_reads_input_once_and_stores_rejected_rows_unchanged(spark, tmp_path):
    delivery = LoadedDelivery(spark, str(tmp_path))
    staged_df, rows_read = with_read_counter(
        make_df(spark, STAGED_ROWS, schemas.STAGED_CHARGES_SCHEMA)
    )
    delivery.load(staged_df)
    assert rows_read.value == len(STAGED_ROWS)
    assert to_multiset(delivery.rejects()) == to_multiset(
        [(*STAGED_ROWS[4], "bad_month"), (*STAGED_ROWS[5], "no_charge_id")]
    )
    loaded_df = delivery.read().filter(F.col("status") == "loaded")
    assert to_multiset(loaded_df.select("cost")) == to_multiset(
        [(1,), (None,), (Decimal("2.5"),), (30,)]
    )


def test_merge_upserts_staged_charges_atomically_and_idempotently(
    spark, company, tmp_path
):
    cost_table = CostTable(spark, str(tmp_path))
    staged_df = make_df(spark, STAGED_ROWS, schemas.STAGED_CHARGES_SCHEMA)
    cost_table.create(read_table(spark, company, "chargeback"))
    partitions_before = cost_table.versions.partitions()
    with stopped_at_commit():
        cost_table.merge(staged_df, NOW)
    assert cost_table.versions.partitions() == partitions_before

    assert cost_table.merge(staged_df, NOW) == MergeCounts(
        updated=2, inserted=1, rejected=2
    )
    merged = to_multiset(cost_table.read())
    assert {row[0]: row[4] for row in merged if row[-1]} == {
        6: None,
        7: Decimal("2.5"),
        500: 30,
    }
    assert merged.total() == len(COSTS) + 1
    assert not [
        row for row in merged if row[3] == "202402"
    ], "both of February's lines were moved to March"
    assert (
        cost_table.versions.partitions()["period=202401"]
        == partitions_before["period=202401"]
    )

    cost_table.merge(staged_df, NOW)
    assert to_multiset(cost_table.read()) == merged


def test_adding_totals_batch_is_idempotent_and_append_only_until_compaction(
    spark, tmp_path
):
    schema = "csp STRING, bu_id BIGINT, month DATE, charges BIGINT, cost DECIMAL(18,6)"
    january_key = ("AWS", 1, date(2024, 1, 1))
    july_key = ("AWS", 1, date(2024, 7, 1))
    totals = MonthlyTotals(spark, str(tmp_path), fold_at=2)
    totals.add(
        make_df(spark, [(*january_key, 2, Decimal(5)), (*july_key, 1, None)], schema), 0
    )
    dirs_before = totals.versions.folders()
    for _ in range(2):
        restarted = MonthlyTotals(spark, str(tmp_path))
        assert (
            restarted.add(
                make_df(spark, [(*july_key, 3, Decimal(-1))], schema), 1
            ).count()
            == 1
        )
    assert totals.versions.folders()[:-1] == dirs_before
    assert to_multiset(totals.read()) == to_multiset(
        [(*january_key, 2, 5, 0, 0), (*july_key, 4, -1, 0, 1)]
    )

    totals.add(make_df(spark, [(*january_key, 1, Decimal(1))], schema), 2)
    assert len(totals.versions.folders()) == 2
    assert to_multiset(totals.read()) == to_multiset(
        [(*january_key, 3, 6, 0, 2), (*july_key, 4, -1, 0, 1)]
    )


def test_incremental_state_updates_match_full_fit(spark, tmp_path, caplog):
    series = {
        1: [100 + 7 * (month % 5) + month for month in range(16)],
        2: [GAP] * 4 + [5, 9, 4, 8, 3, 7, 2, 6, 1, 5, 9, 4],
        3: [50, 60, 70, 80, 90, 80, 70, 60, 50, 40, 30, GAP, GAP, GAP, GAP, 20],
        4: [3, 1, 4, 1],
    }
    totals_df = make_monthly_totals(spark, series)
    states = ModelStates(spark, str(tmp_path), Smoothing())
    # The last two batches replay months that have already been processed.
    for start, end in [
        ("202001", "202005"),
        ("202006", "202012"),
        ("202010", "202104"),
        ("202101", "202104"),
    ]:
        states.advance(
            totals_df.filter(F.col("month").between(first_day(start), first_day(end))),
            end,
        )
    assert "Ignoring 9 totals" in caplog.text
    rows = states.read().collect()
    assert len(rows) == len(series)
    for row in rows:
        values = [
            value or 0
            for value in (series[2][4:] if row.bu_id == 2 else series[row.bu_id])
        ]
        assert (row.filled_months, row.observed_months) == (
            len(values),
            len(values) - values.count(0),
        )
        assert tuple(row.state) == pytest.approx(textbook.smooth(values)[:2])


def test_state_includes_month_that_arrives_after_future_dated_prepayment(
    spark, tmp_path
):
    history = [50, 60, 70, 80, 90, 80, 70, 60, 50, 40, 30]
    totals_df = make_monthly_totals(spark, {1: [*history, 45, GAP, 900]})
    states = ModelStates(spark, str(tmp_path), Smoothing())
    is_december = F.col("month") == date(2020, 12, 1)
    states.advance(totals_df.filter(~is_december), "202011")
    assert tuple(states.read().first().state) == pytest.approx(
        textbook.smooth([*history, 0, 0, 900])[:2]
    )
    states.advance(totals_df.filter(is_december), "202012")
    assert tuple(states.read().first().state) == pytest.approx(
        textbook.smooth([*history, 45, 0, 900])[:2]
    )


def test_applying_status_reports_is_atomic_and_idempotent(
    spark, awkward_tables, tmp_path, monkeypatch
):
    log_df, reports_df = (
        read_table(spark, awkward_tables, table)
        for table in ("task_log", "task_reports")
    )
    task_log = tasks.TaskLog(spark, str(tmp_path))
    task_log.create(log_df)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(
            tasks,
            "_with_news",
            lambda _, latest: inject_failure(latest, "status", F.col("client_id") == 1),
        )
        task_log.apply(reports_df)
    assert to_multiset(task_log.read()) == to_multiset(log_df)

    task_log.apply(reports_df)
    first_result = to_multiset(task_log.read())
    task_log.apply(reports_df)
    assert to_multiset(task_log.read()) == first_result != to_multiset(log_df)


def test_concurrent_status_writes_all_persist_without_rewriting_log(spark, tmp_path):
    path, run_date = str(tmp_path), date(2024, 5, 1)
    task_log = tasks.TaskLog(spark, path)
    task_log.create(
        make_df(
            spark,
            [(99, "other", "Import", "prod", run_date, "started", None, NOW)],
            schemas.TASK_LOG_SCHEMA,
        )
    )
    dirs_before = task_log.runs.folders()

    def record_status(client_id, status):
        tasks.TaskLog(spark, path).record(
            Task(path, client_id), "name", run_date, status
        )

    for status in ("started", "failed", "success"):
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(record_status, range(16), [status] * 16))
        expected = to_multiset(
            [(99, "started"), *((client_id, status) for client_id in range(16))]
        )
        assert to_multiset(task_log.read().select("client_id", "status")) == expected
    assert task_log.runs.folders() == dirs_before

    task_log.apply(make_df(spark, [], schemas.TASK_REPORTS_SCHEMA))
    assert to_multiset(task_log.read().select("client_id", "status")) == expected
    assert not [file for file in task_log.read().inputFiles() if "/statuses/" in file]
    record_status(16, "started")
    assert task_log.read().count() == 18


def test_record_and_read_do_not_list_compacted_status_files(
    spark, tmp_path, monkeypatch
):
    task_log = tasks.TaskLog(spark, str(tmp_path))
    run_date = date(2024, 5, 1)
    task_log.record(Task("", 1), "name", run_date, "failed")
    task_log.apply(make_df(spark, [], schemas.TASK_REPORTS_SCHEMA))
    # Simulate 5,000 more compacted status files. They are invalid Parquet, so reading any of them would fail.
    for i in range(5000):
        (tmp_path / f"statuses/0/{i}.parquet").write_text("made-up rubbish")

    listed_paths, original_names = [], storage._names
    monkeypatch.setattr(
        storage,
        "_names",
        lambda session, path: listed_paths.append(path)
        or original_names(session, path),
    )
    task_log.record(Task("", 2), "name", run_date, "success")
    assert listed_paths == []
    log_df = task_log.read()
    assert to_multiset(log_df.select("client_id", "status")) == to_multiset(
        [(1, "failed"), (2, "success")]
    )
    assert len(log_df.inputFiles()) == 2 and not [
        path for path in listed_paths if "/statuses" in path
    ]


def test_status_written_during_compaction_is_not_lost(spark, tmp_path, monkeypatch):
    for inbox_id in range(38):
        (tmp_path / f"statuses/{inbox_id}").mkdir(parents=True)
    task_log = tasks.TaskLog(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet

    def compact_then_write(writer, path):
        assert "/statuses/37/" in path
        monkeypatch.undo()
        task_log.apply(make_df(spark, [], schemas.TASK_REPORTS_SCHEMA))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", compact_then_write)
    task_log.record(Task("", 1), "name", date(2024, 5, 1), "success")
    assert to_multiset(task_log.read().select("client_id", "status")) == to_multiset(
        [(1, "success")]
    )
