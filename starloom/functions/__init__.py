"""Native Spark column expressions that never fail on malformed input."""
