"""Models for arrest classification and evaluation, clustering, topic modelling and forecasting."""
