"""Operators that prepare text and chat tables for training language models."""
