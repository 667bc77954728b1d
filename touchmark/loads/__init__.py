"""Jobs that write to persistent tables: CSV loads, row-level extracts and incremental table updates."""
