"""Text preprocessing for language model training: extraction, classification, deduplication, mixing and packing."""
