"""Data sources and sinks: feeds, report directories, stored tables and databases."""
