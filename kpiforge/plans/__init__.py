"""The order-analytics pipeline: clean layer, facts, KPIs, checks and layer jobs."""
