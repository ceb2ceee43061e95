"""DataFrame-to-DataFrame operators: means, trends, summaries, landings, current readings, regimes."""
