"""Substitution, loyalty and margin analytics for retail assortments, on Apache Spark."""

__version__ = "0.1.0"
