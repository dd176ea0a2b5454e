"""Sources of messages and source metadata: topics, archives, catalogs and captures."""
