"""Data quality checks for the fact tables and audits of the event log."""
