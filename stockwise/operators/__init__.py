"""DataFrame operators: keys, dimension and fact loads, audits, KPIs, features, statistics and models."""
