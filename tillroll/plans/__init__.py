"""Jobs: the load, the reports and the diagnostics, composed from operators."""
