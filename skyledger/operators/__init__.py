"""Generic DataFrame operators: key handling, validation, intervals, lookups, graphs."""
