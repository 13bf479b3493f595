"""Machine learning jobs for scoring, forecasting and topic modelling."""
