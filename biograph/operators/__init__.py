"""DataFrame operators over delivered node/edge lines and the typed graph."""
