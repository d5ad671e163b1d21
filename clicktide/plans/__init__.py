"""Jobs and queries over stored feeds."""
