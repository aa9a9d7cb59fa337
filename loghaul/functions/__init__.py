"""Column functions: time parsing and labels, casts, URIs and hosts, JSON fields."""

from loghaul.functions import casts, json, text, times

__all__ = ["casts", "json", "text", "times"]
