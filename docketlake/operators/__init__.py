"""DataFrame -> DataFrame operators over the court tables."""
