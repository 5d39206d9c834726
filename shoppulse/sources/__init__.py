"""Table readers, stream sources and sinks."""
