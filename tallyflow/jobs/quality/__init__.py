"""Data quality jobs: pass/fail checks, diagnostic reports and data repairs."""
