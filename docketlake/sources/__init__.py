"""Table readers, file listings and sinks."""
