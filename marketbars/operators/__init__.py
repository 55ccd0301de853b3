"""DataFrame transforms over bars, summaries and the load bookkeeping tables."""
