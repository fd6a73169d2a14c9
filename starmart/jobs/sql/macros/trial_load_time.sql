TIMESTAMPTZ '2026-07-01 06:00:00+00'
