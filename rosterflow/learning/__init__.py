"""Models trained on roster data for forecasting, prediction and clustering."""
