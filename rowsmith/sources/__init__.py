"""Data sources and sinks: input files, catalog tables, stores and scratch space."""
