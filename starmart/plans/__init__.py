"""The sales warehouse: rules, dimensions, facts, KPI, cube, reports,
audits, checks and maintenance jobs, assembled from ``starmart.operators``."""
