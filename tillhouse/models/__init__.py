"""Spark ML models that train on all data before a cutoff time and score the data from then on."""
