"""Delivery-time regression: features, label encoding, MLlib candidates, storage and batch serving."""
