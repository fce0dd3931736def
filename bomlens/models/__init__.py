"""Models trained on historical data and applied to an incoming delivery."""
