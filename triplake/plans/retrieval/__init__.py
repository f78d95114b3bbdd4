"""Retrieval-augmented generation (RAG) over release notes: embedding, search, prompts and chat."""
