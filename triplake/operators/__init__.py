"""Generic, skew-resistant DataFrame operators with no trip-specific logic."""
