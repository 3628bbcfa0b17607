"""Prepare text for training language models: filter, deduplicate, decontaminate, audit and tokenise it."""
