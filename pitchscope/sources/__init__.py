"""Package sources: table readers and writers."""
