"""Bounded-size sketches for approximate queries, for when exact results need a costly shuffle."""
