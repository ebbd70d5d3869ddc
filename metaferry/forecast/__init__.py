"""Models trained on the outcome log to predict attempt failures and copy durations."""
