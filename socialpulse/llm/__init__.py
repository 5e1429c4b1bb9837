"""Preparing text for language-model training: filters, de-duplication, mixing and packing."""
