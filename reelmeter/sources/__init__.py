"""Data sources and sinks: landing directories, the catalog store and databases."""
