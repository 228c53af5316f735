"""DataFrame -> DataFrame operators of the sleep pipeline."""
