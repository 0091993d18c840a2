"""Classification, clustering and forecasting models trained on trip data."""
