"""Building blocks of a training-data pipeline: filter, deduplicate, scan, mix and pack text."""
