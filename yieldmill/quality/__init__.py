"""Data quality checks for source errors that would silently drop funds or distort their returns."""
