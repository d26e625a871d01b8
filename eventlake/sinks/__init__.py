"""Sinks: idempotent table loads, batched delivery, documents, files and topics."""
