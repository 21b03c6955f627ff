"""DataFrame-to-DataFrame operators: cleaning, normalising, checks, similarity, recommending."""
