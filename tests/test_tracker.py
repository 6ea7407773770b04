"""Property-based tests for the session processor, using in-memory state and random arrivals."""

from types import SimpleNamespace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.streaming.stateful_processor import TimerValues

from tideglass.functions.times import DAY, HOUR, micros
from tideglass.operators.tracks.spells import LastPingSession
from tideglass.streaming import tracker
from tideglass.streaming.tracker import CURRENT, TOO_LATE, SessionTrackingConfig

SILENCE_MICROS = micros(5 * HOUR)
BATCHES = st.lists(
    st.lists(st.tuples(st.booleans(), st.integers(1, 90)), max_size=5), max_size=9
)


class SingleKeyHarness:
    """Fake stateful processor handle that holds one key's state and timers in memory."""

    def __init__(self):
        self.value = {}
        self.items = []
        self.timers = set()
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.discard

    def getValueState(self, *_):
        return SimpleNamespace(
            get=lambda: self.value.get("row"),
            exists=lambda: bool(self.value),
            update=lambda row: self.value.update(row=row),
            clear=self.value.clear,
        )

    def getListState(self, *_):
        items = self.items
        return SimpleNamespace(
            get=items.copy, appendList=items.extend, clear=items.clear
        )


@settings(max_examples=1500, deadline=None)
@given(BATCHES, st.booleans(), st.sampled_from([None, 0, 1]))
def test_output_matches_batch_sessionization_excluding_late_pings(
    batches, times_out, retention_days
):
    """Pings for other keys only advance the watermark, which takes effect in the next batch."""
    config = SessionTrackingConfig(
        LastPingSession,
        SILENCE_MICROS - 1,
        "id",
        lambda _, is_closed: is_closed >= times_out,
        times_out,
        retention_days,
    )
    processor = tracker._SessionProcessor(config, ["mmsi"])
    state = SingleKeyHarness()
    processor.init(state)
    latest_by_id, accepted_pings, watermark = {}, set(), 0
    for batch_id, batch in enumerate([*batches, []]):
        event_times = [micros(hour * HOUR) for _, hour in batch]
        pings = {
            (ts, 10 * batch_id + i) for i, ts in enumerate(event_times) if batch[i][0]
        }
        rows = [(1, ts, ts, 1, ping_id, 0.0, 0.0) for ts, ping_id in pings]
        changes = list(
            processor.handleInputRows((1,), iter(rows), TimerValues(0, watermark))
        )
        for expiry in [expiry for expiry in state.timers if expiry <= watermark]:
            changes += processor.handleExpiredTimer(
                (1,), TimerValues(0, watermark), None
            )
            state.timers.discard(expiry)

        late_pings = {
            (row.last_at, row.id) for row in changes if row.change == TOO_LATE
        }
        assert all(
            retention_days is not None and watermark - ts > micros(retention_days * DAY)
            for ts, _ in late_pings
        )
        assert (
            len({row.id for row in changes}) == len(changes) and len(state.timers) <= 1
        )
        latest_by_id |= {row.id: row for row in changes}
        accepted_pings, watermark = accepted_pings | pings - late_pings, max(
            [watermark, *event_times]
        )

    sorted_pings = sorted(accepted_pings)
    next_event_times = [*(ts for ts, _ in sorted_pings[1:]), None]
    assert {
        row.id: row.resumed_at for row in latest_by_id.values() if row.change == CURRENT
    } == {
        ping_id: next_ts if times_out else None
        for (ts, ping_id), next_ts in zip(sorted_pings, next_event_times)
        if (next_ts or watermark) - ts >= SILENCE_MICROS or not (next_ts or times_out)
    }
