"""DataFrame-to-DataFrame operators: rollups, merges, reports, counters,
orderings and word count."""
