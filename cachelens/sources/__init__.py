"""Readers: capture lines, pool file, the typed access log and stored exports."""
