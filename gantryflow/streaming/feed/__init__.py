"""Jobs that clean, store, index and monitor the feed itself."""
