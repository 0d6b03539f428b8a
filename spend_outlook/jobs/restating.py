"""Restate stored model states when late-arriving cost lines change months that were already fitted.

A state can be advanced incrementally but not corrected in place: it depends on every earlier month, and the first ten
also determine its initial value. Monthly totals are therefore stored alongside the states and used to refit any series
that receives a new line. They take only a few dozen values per series, regardless of the number of cost lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.models import next_state, initial_state
from spend_outlook.analysis.rollup import own_totals
from spend_outlook.analysis.series import SERIES_KEYS, pack_series
from spend_outlook.columns import month_text
from spend_outlook.errors import SettingsError
from spend_outlook.jobs.loading import (
    LOAD_MONTHS,
    MonthlyTotals,
    split_by_load_month,
    unit_shard,
)
from spend_outlook.jobs.streaming import UpsertTable
from spend_outlook.settings import OPEN_MONTH, DEFAULT_SETTINGS, Smoothing, Source
from spend_outlook.sources import read_table
from spend_outlook.storage import scratch_folder

_STATES = (
    "csp STRING, bu_id BIGINT, last_month DATE, observed_months INT, filled_months INT,"
    " state STRUCT<level: DOUBLE, trend: DOUBLE>, restatements INT"
)


class RestatedStates:
    """Maintain the damped model's level and trend for each unit's direct spend, matching a full refit on all lines.

    Each batch reads only the shards containing its series, and writes only its own totals and those series' states.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        smoothing: Smoothing = DEFAULT_SETTINGS.smoothing,
    ) -> None:
        self._smoothing = smoothing
        self.totals = MonthlyTotals(spark, f"{path}/totals", unit_shard())
        self.states = UpsertTable(
            spark, f"{path}/states", _STATES, SERIES_KEYS, unit_shard()
        )

    def apply(self, charges_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of cost lines, which may update any month, fill a gap or extend either end of a series.

        Batches must arrive in ID order. Retries are idempotent: an interrupted batch is completed, and no batch is
        counted twice. Lines without a provider, a unit or a valid month are skipped.
        """
        if self.states.has(batch_id):
            return
        started_ids = {
            int(label.removeprefix("batch-")) for label in self.totals.versions.labels()
        } - {batch_id}
        if started_ids and (
            batch_id < max(started_ids) or not self.states.has(max(started_ids))
        ):
            raise SettingsError(
                f"Batch {batch_id} can't follow batch {max(started_ids)}, which is later or is not finished"
            )

        batch_totals_df = self.totals.add(
            own_totals(charges_df.filter(F.col("business_unit_id").isNotNull())),
            batch_id,
        )
        changed_keys_df = batch_totals_df.select(*SERIES_KEYS)
        is_restatement = (F.col("earliest_month") <= F.col("last_month")).cast("int")
        restatement_counts_df = (
            batch_totals_df.groupBy(*SERIES_KEYS)
            .agg(F.min("month").alias("earliest_month"))
            .join(self.states.read(only=changed_keys_df), SERIES_KEYS, "left")
            .select(
                *SERIES_KEYS,
                F.coalesce(F.col("restatements") + is_restatement, F.lit(0)).alias(
                    "restatements"
                ),
            )
        )
        spend = F.col("spend")
        state = F.aggregate(
            spend,
            initial_state(spend),
            lambda acc, value: next_state(acc, value, self._smoothing),
        )
        refitted_df = pack_series(self.totals.read(only=changed_keys_df)).select(
            *SERIES_KEYS,
            "last_month",
            "observed_months",
            "filled_months",
            state.alias("state"),
        )
        self.states.put(refitted_df.join(restatement_counts_df, SERIES_KEYS), batch_id)

    def read(self) -> DataFrame:
        """Return each series' ``state`` as of its last month.

        ``restatements`` counts the batches that contained a line dated in or before the series' last fitted month.
        """
        return self.states.read()


def restate_model_states(
    spark: SparkSession,
    tables: Source,
    open_month: str = OPEN_MONTH,
    load_months: Sequence[str] = LOAD_MONTHS,
) -> DataFrame:
    """Apply all loads and return the final level, trend and restatement count of each long-history series."""
    charges_df = read_table(spark, tables, "chargeback").filter(
        F.col("month") != month_text(open_month)
    )
    state_store = RestatedStates(spark, scratch_folder(spark, "restated"))
    for batch_id, batch_df in enumerate(split_by_load_month(charges_df, load_months)):
        state_store.apply(batch_df, batch_id)
    long_history_df = state_store.read().filter(
        F.col("observed_months") >= DEFAULT_SETTINGS.min_history
    )
    return long_history_df.select(
        *SERIES_KEYS,
        "last_month",
        "filled_months",
        F.col("state.level").alias("final_level"),
        F.col("state.trend").alias("final_trend"),
        "restatements",
    )
