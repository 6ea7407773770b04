"""Streaming tables that depend on earlier rows. Each batch recomputes only the rows it affects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.ranking import first_per_key, last_per_key
from tideglass.operators.core.staging import (
    materialize,
    materialize_with_count,
    materialize_with_size,
)
from tideglass.operators.feeds.ais import parse_frames
from tideglass.operators.tracks.encounters import overflights
from tideglass.operators.tracks.movement import (
    find_motion_periods,
    get_motion_states,
    state_changes_of,
)
from tideglass.settings import OverflightRule
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.reach import ScanScope
from tideglass.streaming.running import Job, start
from tideglass.streaming.sinks import (
    BATCH_ID_COLUMN,
    AppendTable,
    FoldedTable,
    ChangelogTable,
    UpsertTable,
    schema_of,
)

_PERIODS_SCHEMA = "mmsi bigint, id bigint, received_at timestamp, moving boolean, previous_since timestamp"
_OVERFLIGHTS_SCHEMA = """
    aircraft_ping_id bigint, vessel_ping_id bigint, icao24 string, mmsi bigint,
    altitude_m decimal(10,2), distance_km double, seconds_apart double, received_at timestamp
"""


def _history(
    pings: DataFrame, table_dir: str, sender: str | None = None
) -> FoldedTable:
    """Return the job's internal table of processed pings, hidden from readers of its output."""
    return FoldedTable(f"{table_dir}/_state/pings", schema_of(pings), sender=sender)


def deduplicate_observations(
    messages: DataFrame, table_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Job:
    """Append deduplicated vessel observations, no matter how late a duplicate arrives."""
    observations = (
        parse_frames(messages)
        .select("mmsi", "event_time", "latitude", "longitude")
        .dropna()
        .filter(col("mmsi") != 0)
    )
    table = FoldedTable(table_dir, schema_of(observations), "event_time", "event_date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        existing = table.read(
            batch.sparkSession,
            ScanScope.around(incoming, "event_time"),
            before=batch_id,
        )
        table.append(incoming.join(existing, incoming.columns, "left_anti"), batch_id)

    return start(observations, process_batch, table, pace)


def state_changes(
    pings: DataFrame, table_dir: str, pace: TriggerConfig = TriggerConfig()
) -> Job:
    """Maintain a table of vessel transitions between moving and stopped.

    A vessel's motion periods are recomputed from its earliest ping in the batch. The period active
    at that time summarizes all earlier history: it is the predecessor of the first reopened period
    or, if none is reopened, the vessel's latest period. Stored periods also substitute for their
    pings as long as the new pings have the same motion state. Historical pings are read only from
    a vessel's first conflicting ping onwards.
    """
    states = get_motion_states(pings)
    history = _history(states, table_dir, "mmsi")
    latest_table = UpsertTable(f"{table_dir}/_state/latest", _PERIODS_SCHEMA, ["mmsi"])
    table = ChangelogTable(
        table_dir, _PERIODS_SCHEMA, ["id", "received_at"], "received_at", "mmsi"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history.append(batch, batch_id)
        batch_vessels, vessel_bytes = materialize_with_size(
            batch.groupBy("mmsi").agg(F.min("received_at").alias("since"))
        )
        scope = ScanScope.around(batch_vessels, "since", sender="mmsi").onwards()

        reopened = materialize(
            _filter_vessel_rows_since(
                table.read(spark, scope, before=batch_id), batch_vessels, vessel_bytes
            )
        )
        preceding_periods = reopened.withColumns(
            {"received_at": col("previous_since"), "moving": ~col("moving")}
        )
        latest_periods = latest_table.read(spark, before=batch_id).join(
            batch_vessels, "mmsi", "left_semi"
        )
        initial_periods = first_per_key(
            preceding_periods.unionByName(latest_periods).select(*batch.columns),
            ["mmsi"],
            ["received_at"],
        )
        timeline = (
            initial_periods.dropna()
            .unionByName(reopened.select(*batch.columns))
            .unionByName(batch)
        )
        timeline = materialize(timeline)
        periods = materialize(find_motion_periods(timeline))
        if batch_id:
            transitions = periods.join(batch, "id", "left_semi").groupBy("mmsi")
            transitions, transition_bytes = materialize_with_size(
                transitions.agg(F.min("received_at").alias("since"))
            )
            replay_scope = ScanScope.around(
                transitions, "since", sender="mmsi"
            ).onwards()
            stored_pings = history.read(spark, replay_scope, before=batch_id).drop(
                BATCH_ID_COLUMN
            )
            replayed, count = materialize_with_count(
                _filter_vessel_rows_since(stored_pings, transitions, transition_bytes)
            )
            if count:
                periods = materialize(
                    find_motion_periods(timeline.unionByName(replayed).distinct())
                )
        table.revise(
            reopened,
            _filter_vessel_rows_since(periods, batch_vessels, vessel_bytes),
            batch_id,
        )
        latest_table.upsert(
            last_per_key(periods, ["mmsi"], ["received_at", "id"]), batch_id
        )

    return start(states, process_batch, table, pace).showing(state_changes_of)


def _filter_vessel_rows_since(
    rows: DataFrame, vessels: DataFrame, vessel_bytes: int
) -> DataFrame:
    """Return the rows of the given vessels at or after each vessel's ``since`` timestamp."""
    time_condition = col("received_at") >= col("since")
    return size_aware_join(
        rows, vessels, vessel_bytes, ["mmsi"], "left_semi", time_condition
    )


def low_overflights(
    aircraft_pings: DataFrame,
    vessel_pings: DataFrame,
    table_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    rule: OverflightRule = OverflightRule(),
) -> Job:
    """Append all pairs of low-altitude aircraft pings and vessel pings close in space and time.

    A match is written by the batch in which the second of its two pings arrives. Historical pings
    are never joined with each other.
    """
    common_columns = ["id", "received_at", "latitude", "longitude"]
    pings = (
        aircraft_pings.filter(col("altitude_m") <= rule.max_altitude_m)
        .select(*common_columns, "icao24", "altitude_m")
        .unionByName(
            vessel_pings.select(*common_columns, "mmsi"), allowMissingColumns=True
        )
    )
    history = _history(pings, table_dir)
    table = AppendTable(table_dir, _OVERFLIGHTS_SCHEMA)

    def select_aircraft(rows: DataFrame) -> DataFrame:
        return rows.filter(isnotnull("icao24")).drop("mmsi")

    def select_vessels(rows: DataFrame) -> DataFrame:
        return rows.filter(isnotnull("mmsi")).drop("icao24", "altitude_m")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history.append(batch, batch_id)
        incoming = materialize(batch)

        def read_history_around(new_pings: DataFrame) -> DataFrame:
            scope = ScanScope.around(new_pings, "received_at", rule.max_apart)
            return history.read(batch.sparkSession, scope, before=batch_id).drop(
                BATCH_ID_COLUMN
            )

        matches = overflights(
            select_aircraft(incoming),
            select_vessels(
                incoming.union(read_history_around(select_aircraft(incoming)))
            ),
            rule,
        )
        if batch_id:
            matches = matches.union(
                overflights(
                    select_aircraft(read_history_around(select_vessels(incoming))),
                    select_vessels(incoming),
                    rule,
                )
            )
        table.append(matches, batch_id)

    return start(pings, process_batch, table, pace).showing(
        lambda rows: rows.drop("received_at")
    )
