"""Sources and sinks: delivered tables, raw feed files, the date-partitioned store."""
