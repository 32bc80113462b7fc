"""Reusable table operators: dedup, upsert, type-2 history, basket pairs, profiles and checks."""
