"""Persistence of result tables, model state and saved models on shared storage."""
