SELECT * FROM aircraft_tracks WHERE received_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00'
