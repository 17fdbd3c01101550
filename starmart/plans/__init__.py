"""Query plans for the sales star schema, as a view over the source or read from a warehouse."""
