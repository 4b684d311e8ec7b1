"""Jobs that analyze wine laboratory test data."""
