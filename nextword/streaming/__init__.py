"""Jobs that keep results current while corpus records arrive."""
