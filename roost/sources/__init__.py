"""Readers for raw extracts and lookups, and sinks for warehouse tables."""
