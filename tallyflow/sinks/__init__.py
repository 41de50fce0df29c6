"""Output sinks: file directories in any format, and tables that support append and merge."""
