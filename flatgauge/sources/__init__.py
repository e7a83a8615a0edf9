"""Data I/O: explicit schemas, raw text formats, published tables and model artifacts."""
