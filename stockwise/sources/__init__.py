"""Table loading, legacy feed parsing, extracts and archives."""
