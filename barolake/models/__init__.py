"""Models trained on readings. Per-chip parameters are kept in DataFrames, never on the driver."""
