"""Sources and sinks: input tables, topics, stored tables, dimensions and databases."""
