"""Reusable DataFrame operators: skew-safe top-k per group, global ranks,
data checks and connected components."""
