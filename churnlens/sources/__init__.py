"""Readers for the relational tables and the raw JSON event exports, plus CSV export."""
