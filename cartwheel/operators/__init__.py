"""DataFrame-to-DataFrame operators: enrichment, merge, cleaning, summaries, reports and checks."""
