"""Column expressions: time parts, event keys, quarantine rules."""
