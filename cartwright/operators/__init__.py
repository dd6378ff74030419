"""DataFrame operators: event preparation, window summaries, rankings, fraud
rules, reports, incremental merges, history, quality checks and marts."""
