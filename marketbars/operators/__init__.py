"""DataFrame-to-DataFrame operators on bars, summaries and feed updates."""
