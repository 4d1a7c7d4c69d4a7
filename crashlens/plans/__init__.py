"""The analyses, each a lazy function from crash tables to a result DataFrame."""
