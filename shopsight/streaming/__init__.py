"""Micro-batch jobs over the ad-click stream."""
