"""Jobs that combine the prepared feeds into model training datasets."""
