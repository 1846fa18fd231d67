"""Route and traffic models: forecasting, code share classification, hourly profile clustering and route suggestions."""
