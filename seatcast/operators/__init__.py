"""Generic DataFrame operators with no election-specific logic."""
