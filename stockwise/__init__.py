"""Supply-chain analytics on Spark: feeds to star schema, KPIs, statistics,
models and streaming tables, all as DataFrame jobs."""
