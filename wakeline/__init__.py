"""Wakeline: Spark analytics for a shared pixel canvas and for flight delays."""

__version__ = "0.1.0"
