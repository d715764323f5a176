"""Data sources and sinks: input tables, raw files, stored models and job outputs."""
