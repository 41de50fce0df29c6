"""Load jobs for yearly files, metadata documents, folders and tables."""
