"""An exact Jaccard self-join of documents over their sets of word shingles."""
