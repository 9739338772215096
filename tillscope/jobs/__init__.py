"""Jobs that read, transform and write data. Callers supply all locations and settings."""
