"""Leaderboards and market-share reports on the blocks that a relay delivers, built on Spark."""

__version__ = "0.1.0"
