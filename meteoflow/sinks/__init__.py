"""Writers: full-refresh tables, append-only tables and create-if-absent tables."""
