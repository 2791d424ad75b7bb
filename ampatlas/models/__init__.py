"""Models trained on the register. Predictions are suggestions for review and never overwrite the Silver layer."""
