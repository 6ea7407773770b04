"""User-configurable query filters and detection thresholds."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Results never depend on the wall clock, so every run is reproducible.
DEFAULT_AS_OF = datetime(2026, 3, 31, tzinfo=timezone.utc)

VESSEL_STATES = ("Moving", "Docked", "Loitering")
PRIORITIES = ("URGENT", "HIGH", "MEDIUM", "LOW")


def _validate_choices(values: tuple[str, ...], allowed: tuple[str, ...]) -> None:
    invalid = [value for value in values if value not in allowed]
    if invalid:
        raise ValueError(f"{invalid} not among {list(allowed)}")


@dataclass(frozen=True)
class TrafficView:
    """Filters that define current traffic, and the search radius around an event.

    Ranges are inclusive. Empty ``states`` selects all states. The look-back window has no upper
    bound, so the latest pings are always included; for a point-in-time query, also set ``until``.
    """

    as_of: datetime = DEFAULT_AS_OF
    hours: float = 24.0
    radius_km: float = 20.0
    speed_range: tuple[float, float] = (0.0, 30.0)
    altitude_range: tuple[float, float] = (0.0, 15000.0)
    states: tuple[str, ...] = ()
    until: datetime | None = None

    def __post_init__(self) -> None:
        _validate_choices(self.states, VESSEL_STATES)
        if self.radius_km <= 0:
            raise ValueError("radius_km must be positive")

    @property
    def since(self) -> datetime:
        """Start of the look-back window."""
        return self.as_of - timedelta(hours=self.hours)


@dataclass(frozen=True)
class NearbyRule:
    """Thresholds for matching live assets to a nearby event. All limits are inclusive."""

    radius_km: float = TrafficView.radius_km
    speed_range: tuple[float, float] = TrafficView.speed_range
    altitude_range: tuple[float, float] = TrafficView.altitude_range

    def __post_init__(self) -> None:
        if self.radius_km <= 0:
            raise ValueError("radius_km must be positive")


@dataclass(frozen=True)
class EventFilter:
    """Confidence and priority filters for correlated events."""

    min_confidence: float = 0.0
    priorities: tuple[str, ...] = PRIORITIES

    def __post_init__(self) -> None:
        _validate_choices(self.priorities, PRIORITIES)


@dataclass(frozen=True)
class LoiterRule:
    """Thresholds for classifying a vessel as loitering. All limits are inclusive."""

    min_pings: int = 8
    min_slow_pings: int = 3
    min_minutes: float = 45.0
    max_speed_knots: float = 5.0
    max_radius_km: float = 1.5


@dataclass(frozen=True)
class EpisodeRule:
    """Inclusive thresholds for detecting low-speed episodes and classifying them as loitering."""

    max_speed_knots: float = 5.0
    max_gap_minutes: float = 30.0
    min_pings: int = 8
    min_minutes: float = 45.0
    max_radius_km: float = 1.5

    @property
    def max_gap(self) -> timedelta:
        """Maximum time between consecutive pings in an episode."""
        return timedelta(minutes=self.max_gap_minutes)


@dataclass(frozen=True)
class EncounterRule:
    """Thresholds for detecting an encounter between two vessels."""

    slot_minutes: int = 10
    max_speed_knots: float = 5.0
    max_distance_km: float = 0.5
    min_slots: int = 3


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking two pings to one vessel: time gap, plus distance or implied speed."""

    max_minutes_apart: float = 30.0
    same_place_km: float = 1.5
    max_km_per_hour: float = 111.12

    @property
    def max_apart(self) -> timedelta:
        """Maximum time between two linked pings."""
        return timedelta(minutes=self.max_minutes_apart)

    @property
    def max_km(self) -> float:
        """Maximum distance between two linked pings."""
        return max(
            self.same_place_km, self.max_km_per_hour * self.max_minutes_apart / 60
        )


@dataclass(frozen=True)
class OverflightRule:
    """Thresholds for detecting a low-altitude overflight of a vessel."""

    max_altitude_m: float = 1000.0
    max_distance_km: float = 2.0
    max_minutes_apart: float = 5.0

    @property
    def max_apart(self) -> timedelta:
        """Maximum time between the aircraft ping and the vessel ping."""
        return timedelta(minutes=self.max_minutes_apart)


@dataclass(frozen=True)
class ChangeRule:
    """Parameters for change detection between two scenes.

    The default ``patch_size`` suits reduced rasters; full-size scenes use 512. If ``date_pair``
    (older, newer; yyyyMMdd) is not set, each area's two latest scenes are compared.
    """

    patch_size: int = 16
    threshold: float = 0.15
    date_pair: tuple[str, str] | None = None

    def __post_init__(self) -> None:
        if self.patch_size < 1:
            raise ValueError("patch_size must be positive")
        if self.date_pair and self.date_pair[0] >= self.date_pair[1]:
            raise ValueError("date_pair must name the older date first")

    @property
    def label(self) -> str:
        """Suffix encoding the rule's parameters, used to tag the output they produced."""
        return "".join(
            f"-{part}"
            for part in (self.patch_size, self.threshold, *(self.date_pair or ()))
        )
