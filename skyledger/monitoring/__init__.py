"""Data quality monitoring: data tests, health checks, status reports and audits."""
