"""DataFrame -> DataFrame operators: analytics over the stored tables and the ingest
transforms over raw messages and requests."""
