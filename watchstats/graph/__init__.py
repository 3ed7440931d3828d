"""Iterative graph algorithms on node DataFrames (`node`) and edge DataFrames (`src`, `dst` and, if needed, `weight`).

Every step is a join or an aggregation, and joins are salted to handle skew from high-degree nodes. Each step's result
is materialized to shared storage, which truncates lineage and limits recomputation after executor loss to one step.
"""
