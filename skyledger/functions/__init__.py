"""Column expressions: clocks, timestamps, parsing and decoding."""
