"""Machine learning models trained on the feeds."""
