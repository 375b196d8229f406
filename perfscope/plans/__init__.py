"""Query plans: reports, time series, top-k, dashboards, monitoring, ingest."""
