"""Column expressions: fingerprints, text forms, typed literals and time parsing."""
