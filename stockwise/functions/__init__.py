"""Column functions: day-first dates, rounding, ratios and tail probabilities."""
