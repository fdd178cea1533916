"""Data sources and sinks: input tables, topics, the text archive and the result tables."""
