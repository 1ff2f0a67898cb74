"""Document quality filtering with calibrated rules and an ordinal regression model."""
