"""Data quality reporting: rule checks, raw data audits and run monitoring."""
