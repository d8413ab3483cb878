"""Reusable DataFrame transformations: cleaning, audits and skew-tolerant operators."""
