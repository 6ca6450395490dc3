"""Team ratings on the Elo scale: match by match, as snapshots, and fitted to all results."""
