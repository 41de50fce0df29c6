"""Data sources: file directories, the statistics office's datasets, CSV deliveries and JSON series."""
