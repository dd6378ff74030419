"""Sources and sinks: Parquet tables, the message log, CSV exports and seeds."""
