"""DataFrame-to-DataFrame operators: cleaning, enrichment, splits, effects, profiles."""
