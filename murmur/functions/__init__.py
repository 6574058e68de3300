"""Column expressions: message decoding and encoding, sentiment, price parsing."""
