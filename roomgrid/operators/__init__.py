"""DataFrame -> DataFrame operators; entity keys and the time column are parameters."""
