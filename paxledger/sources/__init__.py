"""Readers and writers: text feeds, exports, catalog tables and versioned folders."""
