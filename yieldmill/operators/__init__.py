"""Generic DataFrame operators that Spark does not provide. They contain no fund-specific logic."""
