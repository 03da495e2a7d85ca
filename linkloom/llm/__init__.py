"""Operators that prepare a text corpus for language model training. Nothing else in linkloom depends on them.

All operators handle edge cases the same way. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
Input text is never truncated. Duplicate rows are preserved, and an empty input gives an empty result.
Other columns pass through unchanged, unless an output column of the same name replaces them.
"""
