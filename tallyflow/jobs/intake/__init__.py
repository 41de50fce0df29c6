"""Raw text ingestion: CSV files from local offices and JSON series from an open-data service."""
