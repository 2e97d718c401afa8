"""Incrementally refresh adult battery statuses from late-arriving uploads between full builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.ids import strip_id_suffix, tail
from visitbook.operators.columns import conform_to_schema
from visitbook.operators.joins import join_lookup, semi_join_keys
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.inventory.coverage import with_statuses
from visitbook.plans.inventory.events import VISIT_KEY, build_adult_event_rows
from visitbook.plans.inventory.roster import build_adult_roster
from visitbook.protocol import ADULT
from visitbook.sources.folders import Folder
from visitbook.sources.stored_table import StoredTable
from visitbook.sources.tables import SCHEMAS, StudyTables
from visitbook.workspace import materialize, resolve_output_folder, materialize_if_large


class BatteryStatusStore:
    """A stored battery ``status`` per adult and sub-event, with the ``previous_status`` before its last change."""

    KEY = ["subject", "sub_event"]

    def __init__(self, folder: Folder):
        self._table = StoredTable(folder, self.KEY)

    def exists(self) -> bool:
        return self._table.exists()

    def build(self, tables: StudyTables) -> None:
        """Compute all statuses from the current scores and overwrite the stored table."""
        statuses = self._statuses(build_adult_event_rows(tables), tables)
        self._table.replace(
            statuses.selectExpr(*self.KEY, "status AS previous_status", "status")
        )

    def take_in(self, tables: StudyTables, uploads: DataFrame) -> None:
        """Upsert statuses for the visits affected by the uploaded scores.

        These visits now have data regardless of earlier scores, so those scores are not read. Only changed statuses
        are upserted, in one atomic write that is also the change log entry, so a rerun cannot lose or duplicate one.
        """
        visits = materialize_if_large(
            summarize_battery_pins(uploads).select(
                strip_id_suffix("pin").alias("subject"), tail("pin").alias("event")
            )
        )
        roster = semi_join_keys(build_adult_roster(tables), visits, ["subject"])
        events = semi_join_keys(
            build_adult_event_rows(tables, roster), visits, VISIT_KEY
        )
        current = materialize_if_large(
            self._statuses(events, tables.replacing(battery_scores=uploads))
        )
        stored = self._table.read().selectExpr(*self.KEY, "status AS previous_status")
        changes = materialize(
            join_lookup(stored, current, self.KEY, "inner").filter(
                "status != previous_status"
            )
        )
        if not changes.isEmpty():
            self._table.upsert(changes)

    def read(self) -> DataFrame:
        """Return the stored statuses with a ``changed`` flag."""
        return self._table.read().withColumn(
            "changed", F.expr("status != previous_status")
        )

    def change_log(self) -> DataFrame:
        """Return all recorded changes, each with the table ``version`` that introduced it."""
        return self._table.changes()

    def _statuses(self, events: DataFrame, tables: StudyTables) -> DataFrame:
        return with_statuses(events, tables, ADULT, ["battery"]).selectExpr(
            *self.KEY, "status_battery AS status"
        )


def refresh_battery_statuses(
    spark: SparkSession,
    input_dir: str,
    uploads: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the stored adult battery statuses from a Parquet folder of late-arriving score uploads.

    The first run builds the store from the study's tables. Uploads only update visits already in the store, so set
    ``rebuild`` after the exports or corrections change. Returns all stored statuses.
    """
    tables = StudyTables(spark, input_dir)
    store = BatteryStatusStore(
        resolve_output_folder(spark, output_dir) / "tables" / "battery_statuses"
    )
    if rebuild or not store.exists():
        store.build(tables)
    store.take_in(
        tables,
        conform_to_schema(
            spark.read.parquet(uploads), SCHEMAS["battery_scores"], uploads
        ),
    )
    return store.read()
