"""DataFrame transformations for messages and row-level changes."""
