"""Jobs of the match-statistics workload, composed from the generic operators."""
