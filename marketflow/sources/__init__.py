"""Sources and sinks: input tables, bar files, stage tables, topics and the point store."""
