"""Jobs that analyse training run logs: hyperparameters, batch losses and forecasts."""
