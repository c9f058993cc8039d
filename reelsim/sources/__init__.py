"""Table readers, upload and message parsers, and the versioned table store."""
