"""Reusable DataFrame building blocks.

Each operator is plain DataFrame code: Catalyst plans it, shuffles are keyed on
the grouping or join columns, and aggregations run partially on the map side.
"""
