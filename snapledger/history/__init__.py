"""Change history across feed snapshots and roster polls."""
