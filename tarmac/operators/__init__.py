"""Table operators: cleaning, statistics, encoding, selection, models and tuning."""
