"""Readers and writers for typed inputs, published tables, text files and relational databases."""
