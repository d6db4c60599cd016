"""Column builders: JSON decoding, air quality indices, rounding and time."""
