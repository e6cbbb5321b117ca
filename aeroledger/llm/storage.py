"""Intermediate tables of the text preparation, and broadcasts of those that are small."""

from aeroledger.sources.stored import broadcast_if_small, delete_table, kept, new_table, passing_tables, stored, write_table

__all__ = ["broadcast_if_small", "delete_table", "kept", "new_table", "passing_tables", "stored", "write_table"]
