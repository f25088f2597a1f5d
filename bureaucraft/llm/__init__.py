"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to a folder of
tables: near duplicates, benchmark leaks, quality, mixing, sharding, chat
examples, secrets, web addresses, languages and language-model scores.
"""
