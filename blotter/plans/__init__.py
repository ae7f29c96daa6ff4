"""End-to-end dataflows: summary rebuilds, quarterly loads, backfills, upserts, lake staging."""
