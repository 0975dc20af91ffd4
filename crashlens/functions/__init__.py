"""Column expressions over crash-record labels and codes."""
