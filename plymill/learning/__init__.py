"""Machine learning models for game results, openings, next moves, playing styles and anomaly detection."""
