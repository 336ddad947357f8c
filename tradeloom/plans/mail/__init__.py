"""Ingest reports delivered by email as links or attachments."""
