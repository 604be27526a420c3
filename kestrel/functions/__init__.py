"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from kestrel.functions.durations import hm, hm_numerator, whole_minutes
from kestrel.functions.text import like_regex, strip_space, tokens

__all__ = ["hm", "hm_numerator", "like_regex", "strip_space", "tokens",
           "whole_minutes"]
