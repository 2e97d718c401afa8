"""Provide both inventories to downstream jobs, derived from the current tables or read from approved snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.text import is_filled
from visitbook.operators.columns import union_by_name
from visitbook.plans.inventory.build import checked_inventory, stored_inventory
from visitbook.plans.inventory.coverage import (
    unpivot_statuses,
    status_column,
    compute_statuses,
)
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.inventory.imaging import get_visits_with_imaging
from visitbook.protocol import (
    ADULT,
    IN_PERSON_VISITS,
    STUDIES,
    STATUSES_WITH_DATA,
    YOUTH,
)
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import EXPORT_KEY, StudyTables
from visitbook.workspace import materialize, run_concurrently

# Per study, maps each pin column to the instrument whose status determines whether the pin is allowlisted.
_PIN_INSTRUMENTS = {
    ADULT: {"pin": "battery"},
    YOUTH: {"pin": "battery", "parent_pin": "battery_parent"},
}
# Instrument statuses and other columns used to filter rows for a release.
BATTERIES = {
    study: tuple(pin_instruments.values())
    for study, pin_instruments in _PIN_INSTRUMENTS.items()
}
_ADMITTING_INSTRUMENTS = {**BATTERIES, ADULT: (*BATTERIES[ADULT], "interview")}
_ADMITTING_COLUMNS = {
    ADULT: EXPORT_KEY,
    YOUTH: [*EXPORT_KEY, "db_source", "parent_record_id"],
}


class Inventories:
    """The adult and youth inventories, either precomputed (``built``) or computed on demand for the parts a job needs."""

    def __init__(
        self, tables: StudyTables, built: Mapping[str, DataFrame] | None = None
    ):
        self.tables = tables
        self.built = built

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        inventory_date: datetime.date | None,
    ) -> Inventories:
        """Load the snapshots for ``inventory_date`` from the output folder, or use the current tables if it is None."""
        current = cls(StudyTables(spark, input_dir))
        if inventory_date is None:
            return current
        return current._built_by(
            partial(stored_inventory, Snapshots(spark, output_dir, inventory_date))
        )

    def in_full(self) -> Inventories:
        """Materialize the inventories with all their columns, unless already built."""
        return (
            self
            if self.built
            else self._built_by(partial(checked_inventory, self.tables))
        )

    def for_admitting(
        self, instruments: Mapping[str, Sequence[str]] = _ADMITTING_INSTRUMENTS
    ) -> Inventories:
        """Materialize only the given statuses and the columns needed to filter other datasets, unless already built."""

        def build_inventory(study: str) -> DataFrame:
            columns = [
                *VISIT_KEY,
                *_PIN_INSTRUMENTS[study],
                *_ADMITTING_COLUMNS[study],
                *map(status_column, instruments[study]),
            ]
            return materialize(self.events(study, *instruments[study]).select(columns))

        return self if self.built else self._built_by(build_inventory)

    def events(self, study: str, *instruments: str) -> DataFrame:
        """Return a study's events with status columns for at least the given instruments."""
        return (
            self.built[study]
            if self.built
            else compute_statuses(self.tables, study, instruments)
        )

    def coverage(self, study: str, instruments: Sequence[str]) -> DataFrame:
        """Return a study's coverage in long format: one row per event and ``instrument``, with its ``status``."""
        return unpivot_statuses(self.events(study, *instruments), instruments)

    def visits(self, *studies: str) -> DataFrame:
        """Return ``study``, ``subject`` and ``event`` for each event in the given studies."""
        return union_by_name(
            self.events(study).select(F.lit(study).alias("study"), *VISIT_KEY)
            for study in studies
        )

    def visits_in_person(self) -> DataFrame:
        """Return the in-person visits of both studies with ``imaging`` and ``event_age``."""
        events_df = (
            union_by_name(self.built.values())
            if self.built
            else get_visits_with_imaging(self.tables)
        )
        return events_df.filter(F.col("event").isin(*IN_PERSON_VISITS)).select(
            *VISIT_KEY, "imaging", "event_age"
        )

    def allowlist(self) -> DataFrame:
        """Return ``kind`` and ``id`` for every subject and for every pin that has battery data."""

        def get_allowed_ids(study: str) -> DataFrame:
            pin_instruments = _PIN_INSTRUMENTS[study]
            pins = [
                F.when(
                    F.col(status_column(name)).isin(*STATUSES_WITH_DATA), F.col(pin_col)
                )
                for pin_col, name in pin_instruments.items()
            ]
            events_df = self.events(study, *pin_instruments.values())
            return events_df.select(
                F.posexplode(F.array("subject", *pins)).alias("position", "id")
            )

        kind = F.when(F.col("position") == 0, "subject").otherwise("pin")
        return (
            union_by_name(map(get_allowed_ids, STUDIES))
            .filter(is_filled("id"))
            .select(kind.alias("kind"), "id")
            .distinct()
        )

    @cached_property
    def allowed_pins(self) -> DataFrame:
        """The allowlisted ``pin`` values, materialized so that their size is known in joins with the largest tables."""
        return materialize(
            self.allowlist().filter("kind = 'pin'").selectExpr("id AS pin")
        )

    def _built_by(self, build_fn: Callable[[str], DataFrame]) -> Inventories:
        inventory_dfs = run_concurrently(
            self.tables.spark, [partial(build_fn, study) for study in STUDIES]
        )
        return Inventories(self.tables, dict(zip(STUDIES, inventory_dfs)))
