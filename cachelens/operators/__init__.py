"""DataFrame operators over the typed access log."""
