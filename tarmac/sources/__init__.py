"""Sources and sinks: landed flight tables and report tables."""
