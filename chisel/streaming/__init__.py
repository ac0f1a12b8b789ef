"""Term selection kept current while review files keep landing (Structured Streaming)."""
