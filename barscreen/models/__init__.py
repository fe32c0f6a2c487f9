"""Statistics and models fitted to the indicator history."""
