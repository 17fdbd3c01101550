"""Text preprocessing for language-model training: extract, filter, deduplicate, encode and pack.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the
library depends on it. Its jobs are defined in ``jobs.py`` and documented in its ``README.md``.
"""
