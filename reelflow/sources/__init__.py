"""Sources and sinks: table readers, CSV exchange, keyed publishing, model storage."""
