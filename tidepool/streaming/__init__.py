"""Structured Streaming drivers: running a stream to completion, and state carried between
micro-batches for the operators Spark's own state store cannot express."""
