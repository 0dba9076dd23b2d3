"""Pipeline jobs. Each writes its results to a warehouse atomically."""
