"""Readers, reply decoders and sinks."""

from emberwatch.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
