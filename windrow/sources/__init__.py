"""Sources and sinks: tables, topics, archives and keyed tables."""
