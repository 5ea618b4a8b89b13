"""Fitted models. Their size does not depend on the amount of data."""
