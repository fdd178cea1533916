"""Reusable column expressions. None of them perform I/O or trigger a shuffle."""
