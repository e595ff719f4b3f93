"""Ingestion of raw CSV deliveries from outstations, where the header can differ per file."""
