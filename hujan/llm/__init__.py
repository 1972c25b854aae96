"""Training-data preparation: filtering, extraction, deduplication, mixing and packing of text."""
