"""Schemas, table readers, message envelopes and sinks."""
