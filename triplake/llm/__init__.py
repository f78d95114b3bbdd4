"""Text preprocessing for LLM training: filtering, deduplication, scrubbing and sequence packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns and ignore all others, regardless of
name. Null text is treated as an empty string, and empty input produces an empty result.
"""
