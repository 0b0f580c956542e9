"""Feed and star schemas, feed reading, table publishing and CSV export."""
