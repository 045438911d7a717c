"""Text preparation jobs for training corpora: extraction, filtering, de-duplication, packing."""
