"""Where results go: topics by logical key, the results table, the versioned posts table."""
