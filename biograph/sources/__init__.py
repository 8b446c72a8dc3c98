"""Sources and sinks: delivered tables, TSV line scans, versioned stores, exports."""
