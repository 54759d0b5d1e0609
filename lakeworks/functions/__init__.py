"""Column-level helpers: time conversions, text cleaning, user-defined functions."""
