"""Text preprocessing for model training: filtering, deduplication, mixing, packing and storage.

Nothing else in the library imports this package. It requires the ``corpus`` extra.
"""
