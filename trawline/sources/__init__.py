"""Storage layer: tables, queues, crawler stores and the published index."""
