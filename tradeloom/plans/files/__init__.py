"""File management plans: extraction, ingestion, publishing, retention and monitoring."""
