"""Readers for the system's tables, incremental pulls and stream deliveries."""
