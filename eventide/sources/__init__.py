"""Sources and sinks: declared-schema table reads, day-partitioned raw tables,
topic record folders and quarantine folders."""
