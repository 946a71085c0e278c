"""Jobs that process half-hourly battery readings."""
