"""Sketch-based approximations for queries whose exact result requires a full shuffle."""
