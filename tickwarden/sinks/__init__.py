"""Output sinks: keyed tables that support upserts, and append-only tables."""
