"""Column expressions: validity rules, item features, week rounding, statistics."""
