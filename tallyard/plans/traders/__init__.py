"""Customer profiles and churn risk for a trading platform."""
