"""Fitted models: traffic volume, site clusters and arrival delay (MLlib pipelines)."""
