"""Job-agnostic DataFrame transformations that do not read from input paths."""
