"""Writers: key-tab-value text shards, a versioned keyed table, a routed document store."""
