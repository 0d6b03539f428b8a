from datetime import date

import pytest

from spend_outlook import schemas
from spend_outlook.columns import month_text
from spend_outlook.errors import SettingsError
from spend_outlook.jobs.restating import RestatedStates
from tests import textbook
from tests.samples import FAILURE_MESSAGE, make_charge_rows, make_df

HISTORY = [50, 60, 70, 80, 90, 80, 70, 60, 50, 40, 30, 100]


def lines(spark, *costs):
    """Build a charges DataFrame from (unit, months since January 2020, cost) tuples."""
    dated_costs = [
        ("aws", unit, month_text("202001", month_offset), cost)
        for unit, month_offset, cost in costs
    ]
    return make_df(spark, make_charge_rows(dated_costs), schemas.CHARGES_SCHEMA)


def test_late_arriving_charges_refit_only_affected_series(spark, tmp_path):
    store = RestatedStates(spark, str(tmp_path))
    store.apply(
        lines(
            spark,
            *(
                (unit, *month_cost)
                for unit in range(1, 7)
                for month_cost in enumerate(HISTORY)
            )
        ),
        0,
    )
    store.apply(
        lines(
            spark,
            (1, 11, 800),
            (2, -2, 5),
            (3, 13, 20),
            (4, 0, -70),
            (5, 3, None),
            (7, 4, 9),
        ),
        1,
    )

    expected = {
        1: ([*HISTORY[:-1], 900], 1),
        2: ([5, 0, *HISTORY], 1),
        3: ([*HISTORY, 0, 20], 0),
        4: ([0, *HISTORY[1:]], 1),
        5: (HISTORY, 1),
        6: (HISTORY, 0),
    }
    actual = {
        row.bu_id: row for row in RestatedStates(spark, str(tmp_path)).read().collect()
    }
    assert tuple(actual.pop(7))[2:] == (date(2020, 5, 1), 1, 1, (9, 0), 0)
    assert actual.keys() == expected.keys()
    for unit, (values, restatements) in expected.items():
        assert tuple(actual[unit].state) == pytest.approx(textbook.smooth(values)[:2])
        assert (actual[unit].filled_months, actual[unit].restatements) == (
            len(values),
            restatements,
        )

    written_df = spark.read.parquet(store.states.versions.labels()["batch-1"])
    assert {row.bu_id for row in written_df.collect()} == {1, 2, 3, 4, 5, 7}
    series_key_df = make_df(spark, [("AWS", 6)], "csp STRING, bu_id BIGINT")
    for table in (store.totals, store.states):
        assert (
            len(table.read(only=series_key_df).inputFiles())
            <= 2
            < len(table.read().inputFiles())
        )


def test_failed_batch_blocks_other_batches_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError(FAILURE_MESSAGE)

    store = RestatedStates(spark, str(tmp_path))
    late_df = lines(spark, (1, 0, 5))
    store.apply(lines(spark, (1, 0, 10)), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match=FAILURE_MESSAGE):
        patch.setattr(store.states.versions, "commit", fail_commit)
        store.apply(late_df, 2)
    assert store.read().first().state.level == 10
    for out_of_order_id in (1, 3):
        with pytest.raises(SettingsError, match="can't follow batch 2"):
            store.apply(late_df, out_of_order_id)

    for _ in range(2):
        store.apply(late_df, 2)
    store.apply(lines(spark), 3)
    assert [(row.state.level, row.restatements) for row in store.read().collect()] == [
        (15, 1)
    ]
