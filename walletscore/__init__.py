"""Explainable lending decisions from wallet transaction logs, built on PySpark."""
