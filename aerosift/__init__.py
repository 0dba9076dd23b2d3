"""Spark pipelines that turn raw airline back-office deliveries into validated reporting tables."""

__version__ = "0.1.0"
