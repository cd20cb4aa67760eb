"""Preparation of training text: language labels, deduplication, decontamination, tokens, packing and chat examples."""
