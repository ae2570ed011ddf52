"""Input sources: schema definitions, landing tables, message topics and default settings."""
