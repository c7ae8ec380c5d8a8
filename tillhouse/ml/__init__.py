"""Customer and sales models: clustering, churn prediction, recommendations and forecasting."""
