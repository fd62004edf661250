"""DataFrame transformations used to build the reports and streaming jobs."""
