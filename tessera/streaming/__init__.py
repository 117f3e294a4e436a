"""Incremental aggregations over file streams, with restart-safe outputs."""
