"""Delivery of result tables."""

__all__ = []
