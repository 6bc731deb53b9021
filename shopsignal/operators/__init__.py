"""DataFrame -> DataFrame operators for web sessions, the order star and models."""
