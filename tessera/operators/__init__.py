"""Reusable plan pieces: size-checked broadcasts, skew-safe joins, top-k, components."""
