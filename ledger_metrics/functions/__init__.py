"""Column expressions: block payloads, UTC time, exact rounding and the slot lottery."""
