"""Sync a track store with the ping streams so that spatial queries stay up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull

from tideglass.operators.core.staging import materialize_with_totals
from tideglass.sources.tables import TriggerConfig
from tideglass.sources.track_store import TrackStore
from tideglass.streaming.running import Job, start_in_folder


def stream_to_track_store(
    vessel_pings: DataFrame,
    aircraft_pings: DataFrame,
    store_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> Job:
    """Add each batch to the store and compact small writes. The job's result is the coverage.

    The store deduplicates by ID, so a replayed batch adds only what its first attempt missed, and
    the stream can take over a store that was backfilled from the stored tables.
    """
    store = TrackStore(vessel_pings.sparkSession, store_dir)
    tables = {"mmsi": store.vessels, "icao24": store.aircraft}

    def process_batch(batch: DataFrame, _: int) -> None:
        pings, ping_counts = materialize_with_totals(
            batch, **{name: count(name) for name in tables}
        )
        for sender_column, table in tables.items():
            if ping_counts[sender_column]:
                table.add(pings.filter(isnotnull(sender_column)))
                table.compact()

    all_pings = vessel_pings.unionByName(aircraft_pings, allowMissingColumns=True)
    return start_in_folder(store_dir, all_pings, process_batch, store.coverage, trigger)
