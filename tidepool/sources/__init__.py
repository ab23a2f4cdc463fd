"""Readers: tables by name, text files, strict CSV, JDBC, message topics and change envelopes."""
