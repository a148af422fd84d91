"""Data quality audits that identify source issues and their impact on the warehouse."""
