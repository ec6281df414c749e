"""ML models trained on the cleaned data. Each trains only on past data so it can be evaluated on later data."""
