"""DataFrame operators: top-k, latest row per key, lookups, MD5 shards, schema transforms, row selection."""
