"""Operators that turn a raw document collection into training data.

Quality scores, near-duplicate removal, source mixing, tokenization and token
files, chat formatting, license scans, fingerprints and vector search.  Each
module holds one operator; ``jobs`` applies them to a folder of tables.
"""
