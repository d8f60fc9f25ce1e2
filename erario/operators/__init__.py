"""Domain-agnostic distributed operators for ranking, merging, grouping and matching."""
