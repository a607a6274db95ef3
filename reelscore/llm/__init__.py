"""Preparation of training text: filtering, deduplication, masking, encoding and packing of documents."""
