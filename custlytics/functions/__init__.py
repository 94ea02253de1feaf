"""Column-level helpers: exact rounding, calendar parsing and domain codes."""
