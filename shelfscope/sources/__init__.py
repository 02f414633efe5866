"""Sources and sinks: table readers, landing CSV parsing, archive extraction
and the raw-table load."""
