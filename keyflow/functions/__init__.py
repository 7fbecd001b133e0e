"""Column expressions shared by the operators: tokenizing, parsing and rendering."""

from keyflow.functions.parsing import parse_int_text, parse_reading, reading_fields
from keyflow.functions.rendering import render_reading
from keyflow.functions.text import tokens

__all__ = ["parse_int_text", "parse_reading", "reading_fields", "render_reading", "tokens"]
