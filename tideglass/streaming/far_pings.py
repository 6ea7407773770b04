"""Compute the exact radius of globe-spanning episodes incrementally, without rescanning every ping.

From the opposite side of the globe any ping can be the farthest, so a hull can't replace the full set.
Instead, an episode's state holds its farthest positions and an upper bound on the distance of all other
pings. When the centre moves, the bound grows by the same distance. As long as a cached or new ping lies
beyond the bound, it determines the radius. Only otherwise is the episode's ping history rescanned,
which becomes rarer as the episode grows and its centre stabilizes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tideglass.functions.geo import distance_km
from tideglass.operators.core.ranking import top_per_key
from tideglass.operators.core.staging import materialize, materialize_with_totals
from tideglass.operators.tracks.episodes import EPISODE_COLUMNS, join_episode_pings
from tideglass.settings import EpisodeRule
from tideglass.sources.schemas import create_empty_df
from tideglass.streaming.reach import ScanScope
from tideglass.streaming.sinks import FoldedTable, UpsertTable

REMEMBERED = 256

_KEY = ["mmsi", "start_at"]
_POSITION_COLUMNS = ["latitude", "longitude"]
_PINGS_SCHEMA = "mmsi bigint, received_at timestamp, latitude double, longitude double"
_STATE_SCHEMA = """
    mmsi bigint, start_at timestamp, counted bigint, from_lat double, from_lon double,
    farthest array<struct<latitude: double, longitude: double>>, bound_km double
"""
_ROUNDING_TOLERANCE_KM = 1e-3


@dataclass(frozen=True)
class FarPingStore:
    """Stores a job's low-speed ping history and the state of each vessel's globe-spanning episode."""

    spark: SparkSession
    state_dir: str
    rule: EpisodeRule

    @property
    def _history(self) -> FoldedTable:
        return FoldedTable(f"{self.state_dir}/pings", _PINGS_SCHEMA, sender="mmsi")

    @property
    def _memory(self) -> UpsertTable:
        return UpsertTable(f"{self.state_dir}/farthest", _STATE_SCHEMA, ["mmsi"])

    def record(self, arrivals: DataFrame, batch_id: int) -> None:
        """Store the pings of a batch that has no episodes to :meth:`measure`."""
        self._history.append(arrivals, batch_id)
        self._memory.upsert(create_empty_df(self.spark, _STATE_SCHEMA), batch_id)

    def measure(
        self, episodes: DataFrame, arrivals: DataFrame, batch_id: int
    ) -> DataFrame:
        """Store a batch's pings and return its globe-spanning episodes with their ``radius_km``."""
        self._history.append(arrivals, batch_id)
        episodes = episodes.select(*EPISODE_COLUMNS)
        with_state = episodes.join(self._memory.read(self.spark, before=batch_id), _KEY)
        shift_km = distance_km("from_lat", "from_lon", "center_lat", "center_lon")
        bounds = with_state.select(
            *_KEY, "counted", (col("bound_km") + shift_km).alias("bound_km")
        )
        cached_positions = with_state.select(*EPISODE_COLUMNS, inline("farthest"))
        measured = self._farthest(episodes, arrivals, cached_positions).join(
            bounds, _KEY, "left"
        )

        # Ping counts match unless the episode has merged with an older one that has no saved state.
        counts_match = zeroifnull("counted") + col("read") == col("pings")
        exceeds_bound = (
            col("radius_km") >= zeroifnull("bound_km") + _ROUNDING_TOLERANCE_KM
        )
        measured = measured.withColumn("certain", counts_match & exceeds_bound)
        measured, totals = materialize_with_totals(
            measured, doubtful=count_if(~col("certain"))
        )
        if totals["doubtful"]:
            to_rescan = measured.filter(~col("certain")).select(*EPISODE_COLUMNS)
            scope = ScanScope.during(to_rescan, "start_at", "end_at", "mmsi")
            recomputed = materialize(
                self._farthest(to_rescan, self._history.read(self.spark, scope))
            )
            measured = measured.filter("certain").unionByName(
                recomputed, allowMissingColumns=True
            )
        self._remember(measured, batch_id)
        return measured.select(*EPISODE_COLUMNS, "radius_km")

    def _farthest(
        self,
        episodes: DataFrame,
        pings: DataFrame,
        cached_positions: DataFrame | None = None,
    ) -> DataFrame:
        """Add each episode's farthest distinct positions (``ranking``), radius and count of pings ``read``."""
        episode_pings = join_episode_pings(episodes, pings, self.rule).select(
            *EPISODE_COLUMNS, *_POSITION_COLUMNS
        )
        counts = episode_pings.groupBy(*_KEY).agg(count("*").alias("read"))
        positions = (
            episode_pings.union(cached_positions) if cached_positions else episode_pings
        ).distinct()
        distances = positions.withColumn(
            "km", distance_km("center_lat", "center_lon", *_POSITION_COLUMNS)
        )
        farthest = top_per_key(distances, _KEY, [desc("km")], REMEMBERED + 1, "_place")
        ranking = sort_array(collect_list(struct("km", *_POSITION_COLUMNS)), asc=False)
        radius = F.max("km").alias("radius_km")
        rankings = farthest.groupBy(*_KEY).agg(ranking.alias("ranking"), radius)
        measured = episodes.join(rankings, _KEY, "left").join(counts, _KEY, "left")
        return measured.withColumn("read", zeroifnull("read"))

    def _remember(self, found: DataFrame, batch_id: int) -> None:
        def drop_distance(entry: Column) -> Column:
            return entry.dropFields("km")

        largest_episodes = top_per_key(
            found, ["mmsi"], [desc("pings"), "start_at"], 1, "_place"
        )
        state = largest_episodes.select(
            *_KEY,
            col("pings").alias("counted"),
            col("center_lat").alias("from_lat"),
            col("center_lon").alias("from_lon"),
            transform(F.slice("ranking", 1, REMEMBERED), drop_distance).alias(
                "farthest"
            ),
            greatest(get("ranking", REMEMBERED).km, "bound_km").alias("bound_km"),
        )
        self._memory.upsert(state, batch_id)
