"""Prediction, clustering and similarity models for films, using Spark MLlib and aggregations."""
