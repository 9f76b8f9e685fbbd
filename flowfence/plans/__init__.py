"""Partitioning strategies that avoid skew by splitting long series and large groups across tasks."""
