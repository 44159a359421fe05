"""Build, load and report on the sales star schema."""
