"""Operators for preparing LLM training text. The rest of the library does not depend on them."""
