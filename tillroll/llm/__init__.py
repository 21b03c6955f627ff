"""Operators that prepare text for training language models: filtering, removing copies, scoring,
mixing and tokenising. Each module holds one operator; ``jobs`` runs them over a folder of tables."""
