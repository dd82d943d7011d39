"""Sources and sinks: typed table scans, payload screening and CSV export."""
