"""Text preprocessing for language model training: filtering, deduplication, mixing, packing and search."""
