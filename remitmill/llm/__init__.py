"""Operators that prepare a text corpus for language-model training. The rest of the library doesn't use them."""
