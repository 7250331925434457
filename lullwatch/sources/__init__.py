"""Sources and sinks: datasets, topics, tables and the incident webhook."""
