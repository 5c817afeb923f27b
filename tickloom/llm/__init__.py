"""Text preprocessing for language-model training: filtering, deduplication, packing and archives.

Nothing else in the library depends on this package.
"""
