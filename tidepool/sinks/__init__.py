"""Sinks: CSV folders, relational tables, key-value hashes and row-key stores, all replay-safe."""
