"""Price-return sequences and an LSTM trained and scored across executors."""
