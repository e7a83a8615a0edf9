"""Batch jobs. Each reads and writes the paths it is given and reports through the `flatgauge` logger."""
