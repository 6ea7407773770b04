"""Keep event priorities up to date as vessels and aircraft arrive, leave or stop reporting.

A refresh never reads stored pings. It joins event locations with the live fleet table, which has
one row per current vessel or aircraft, and writes only the events whose nearby activity changed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tideglass.operators.core.staging import materialize_with_totals
from tideglass.operators.fusion.correlation import correlate_events
from tideglass.settings import NearbyRule
from tideglass.sources.schemas import to_ddl
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.roster import fleet_table
from tideglass.streaming.running import Job, start_with_state
from tideglass.streaming.sinks import AppendTable, UpsertTable

_EVENT_COLUMNS = {
    "id": "bigint",
    "aoi_id": "bigint",
    "anomaly_id": "string",
    "priority": "string",
}
_OUTPUT_COLUMNS = {
    **_EVENT_COLUMNS,
    **dict.fromkeys(("confidence", "ndvi_delta", "lat", "lon"), "double"),
    **dict.fromkeys(("nearby_vessels", "nearby_aircraft", "overdue_vessels"), "bigint"),
    "nearest_km": "double",
    "last_activity": "timestamp",
}
_PRIORITY_CHANGE_COLUMNS = {
    **_EVENT_COLUMNS,
    "previous_priority": "string",
    "changed_at": "timestamp",
}


@dataclass(frozen=True)
class LivePriorities:
    """Maintains a table of geolocated events enriched with nearby vessel and aircraft activity.

    ``placed`` returns the events and is called for every batch, so newly loaded or withdrawn events
    are inserted or deleted when the next ping arrives. ``overdue_vessels`` counts the vessels that
    stopped reporting while nearby.
    """

    placed: Callable[[], DataFrame]
    table_dir: str
    rule: NearbyRule = NearbyRule()

    @property
    def events(self) -> UpsertTable:
        """The table holding the current row for each event."""
        return UpsertTable(
            self.table_dir,
            f"{to_ddl(_OUTPUT_COLUMNS)}, gone boolean",
            ["id"],
            removed="gone",
        )

    @property
    def shifts(self) -> AppendTable:
        """The log of priority changes, in event time. Batch sizes determine which are captured."""
        return AppendTable(
            f"{self.table_dir.rstrip('/')}_shifts",
            to_ddl(_PRIORITY_CHANGE_COLUMNS),
            "changed_at",
            "day",
        )

    def start(
        self, fleet_changes: DataFrame, trigger: TriggerConfig = TriggerConfig()
    ) -> Job:
        """Start or resume consuming a stream from :func:`roster.track_fleet_changes`."""
        fleet = fleet_table(fleet_changes, f"{self.table_dir}/_state/fleet")

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            fleet.upsert(changes, batch_id)
            self._refresh(
                fleet.read(changes.sparkSession, before=batch_id + 1), batch_id
            )

        return start_with_state(fleet_changes, process_batch, self.events, trigger)

    def _refresh(self, fleet: DataFrame, batch_id: int) -> None:
        fleet, latest = materialize_with_totals(
            fleet, ping=unix_micros(F.max("received_at"))
        )
        stored_events = self.events.read(fleet.sparkSession, before=batch_id)
        old, new = (
            df.select("id", struct(*_OUTPUT_COLUMNS).alias(name))
            for name, df in (("old", stored_events), ("new", self._correlated(fleet)))
        )
        changes = old.join(new, "id", "full").filter(~equal_null("old", "new"))
        changes = changes.withColumn("row", coalesce("new", "old")).select(
            "row.*",
            isnull("new").alias("gone"),
            col("old.priority").alias("previous_priority"),
        )
        priority_changed = col("priority") != col("previous_priority")
        changes, totals = materialize_with_totals(
            changes, shifts=count_if(priority_changed)
        )
        if totals["shifts"]:
            changed_at = timestamp_micros(lit(latest["ping"]))
            self.shifts.append(
                changes.filter(priority_changed).withColumn("changed_at", changed_at),
                batch_id,
            )
        self.events.upsert(changes.drop("previous_priority"), batch_id)

    def _correlated(self, fleet: DataFrame) -> DataFrame:
        is_vessel = col("kind") == "vessel"
        rule = self.rule
        in_range = when(is_vessel, col("speed_knots").between(*rule.speed_range))
        in_range = in_range.otherwise(col("altitude_m").between(*rule.altitude_range))
        is_overdue_vessel = is_vessel & (col("status") == "overdue")
        eligible_fleet = fleet.filter(in_range)
        return correlate_events(
            self.placed(),
            eligible_fleet,
            rule.radius_km,
            overdue_vessels=is_overdue_vessel,
        )
