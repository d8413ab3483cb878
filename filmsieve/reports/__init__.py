"""Reports on cleaned films and text, grouped by subject.

A ``movies`` parameter takes all cleaned films; a ``valid`` parameter takes those with a trusted
rating. Every ranking fully breaks ties, so results are deterministic.
"""
