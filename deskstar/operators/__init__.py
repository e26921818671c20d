"""DataFrame operators: cleaning, nested data, staging, dimensions, facts, metrics, quality, sampling."""
