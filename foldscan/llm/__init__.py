"""Text preprocessing for LLM training: filtering, deduplication, archives, chat formatting and packing.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Extra columns
are ignored regardless of name, and operators that return documents pass them through unchanged.
"""
