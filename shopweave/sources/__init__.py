"""Readers and writers for tables, exports, command logs and document collections."""
