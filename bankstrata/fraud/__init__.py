"""Fraud detection on clean transactions: rules, device networks, review cases and models."""
