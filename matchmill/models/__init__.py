"""Machine learning jobs trained on the event logs."""
