"""Preparing text collections for training language models: quality scores,
licence scans, token counts, deduplication, decontamination, URL rules, chat
formatting and packing."""
