"""Text-corpus jobs for training data: search, tokens, packing, quality,
fingerprints, archives and duplicate removal."""
