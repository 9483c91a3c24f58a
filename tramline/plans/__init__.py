"""Named jobs: each reads a folder of raw tables and returns one DataFrame."""
