"""DataFrame operators. Each takes and returns a DataFrame and collects nothing to the driver
beyond a bounded summary row."""
